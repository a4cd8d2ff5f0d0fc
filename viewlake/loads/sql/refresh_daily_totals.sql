SELECT
    start_date,
    movie_title,
    count(*) AS sessions,
    count(DISTINCT user_email) AS viewers,
    sum(size_mb) AS size_mb,
    max(delivery) AS last_delivery
FROM typed_streams
WHERE start_date IS NOT NULL AND movie_title IS NOT NULL
GROUP BY ALL
