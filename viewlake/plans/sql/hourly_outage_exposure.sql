SELECT movie_title, hour_start, count(*) AS sessions, count(DISTINCT user_email) AS users
FROM typed_streams
JOIN range(TIMESTAMP '2021-12-01', TIMESTAMP '2022-01-01', INTERVAL 1 HOUR) AS hours(hour_start)
    ON start_ts < hour_start + INTERVAL 1 HOUR AND end_ts > hour_start
WHERE movie_title IS NOT NULL AND duration_s > 0
GROUP BY ALL
