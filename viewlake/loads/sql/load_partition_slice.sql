SELECT
    start_date,
    CASE
        WHEN start_date = '2021-12-25' THEN 4
        WHEN start_date < '2021-12-01' THEN 1
        WHEN start_date < '2022-01-01' THEN 2
        ELSE 3
    END AS load_no,
    count(*) AS sessions,
    sum(size_mb) AS size_mb
FROM typed_streams
GROUP BY start_date
