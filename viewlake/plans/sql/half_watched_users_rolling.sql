SELECT
    midnight::DATE AS report_date,
    count(DISTINCT user_email) FILTER (start_date = midnight) AS users_1d,
    count(DISTINCT user_email) AS users_7d
FROM range(TIMESTAMP '2021-12-01', TIMESTAMP '2022-01-01', INTERVAL 1 DAY) AS days(midnight)
LEFT JOIN (
    SELECT start_date, user_email
    FROM typed_streams
    JOIN movies ON title = movie_title
    WHERE duration_s >= 30 * duration_mins
) ON start_date BETWEEN midnight::DATE - 6 AND midnight::DATE
GROUP BY midnight
