SELECT
    coalesce(movies.title, movie_title) AS title,
    movies.title IS NOT NULL AS in_catalogue,
    count(movie_title) AS sessions,
    count(DISTINCT user_email) AS viewers,
    avg(duration_s) AS average_duration,
    median(titled.size_mb) / 1024 AS median_size_gb
FROM movies
FULL JOIN (SELECT * FROM typed_streams WHERE movie_title IS NOT NULL) AS titled
    ON movie_title = movies.title
GROUP BY ALL
