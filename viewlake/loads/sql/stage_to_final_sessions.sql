SELECT
    movie_title,
    user_email,
    coalesce(size_mb, 0) AS size_mb,
    start_at,
    end_at,
    delivery,
    start_date,
    CASE
        WHEN delivery < '2022-01-01' THEN TIMESTAMP '2021-12-31 02:00:00'
        ELSE TIMESTAMP '2022-01-05 02:00:00'
    END AS loaded_at
FROM typed_streams
WHERE movie_title IS NOT NULL AND user_email IS NOT NULL AND start_date IS NOT NULL
