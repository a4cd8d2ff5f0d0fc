SELECT count(user_email) AS users_watched_50
FROM typed_streams
JOIN movies ON title = movie_title
WHERE start_ts >= '2021-12-25 00:00:00' AND start_ts < '2021-12-31 23:59:00'
    AND duration_s > 30 * duration_mins
