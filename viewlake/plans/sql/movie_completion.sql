SELECT
    title,
    count(duration_s) AS sessions,
    count(*) FILTER (duration_s >= 15 * duration_mins) AS reached_25,
    count(*) FILTER (duration_s >= 30 * duration_mins) AS reached_50,
    count(*) FILTER (duration_s >= 45 * duration_mins) AS reached_75,
    count(*) FILTER (duration_s >= 60 * duration_mins) AS reached_100,
    median(duration_s / (60 * duration_mins)) AS median_share
FROM movies
LEFT JOIN typed_streams ON movie_title = title AND duration_s >= 0
WHERE duration_mins > 0
GROUP BY title
