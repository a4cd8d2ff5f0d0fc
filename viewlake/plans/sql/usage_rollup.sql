SELECT
    ['date_language', 'date', 'language', 'total'][grouping(start_date, original_language) + 1]
        AS grain,
    start_date,
    original_language,
    count(*) AS sessions,
    count(DISTINCT user_email) AS viewers,
    avg(duration_s) AS average_duration,
    sum(typed_streams.size_mb) / 1024 AS size_gb
FROM typed_streams
LEFT JOIN movies ON title = movie_title
WHERE start_date IS NOT NULL
GROUP BY CUBE (start_date, original_language)
HAVING count(*) > 0
