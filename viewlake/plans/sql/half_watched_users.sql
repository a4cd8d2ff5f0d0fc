SELECT count(DISTINCT user_email) AS users
FROM typed_streams
JOIN movies ON title = movie_title
WHERE start_date BETWEEN '2021-12-25' AND '2021-12-31' AND duration_s >= 30 * duration_mins
