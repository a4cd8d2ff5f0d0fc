SELECT
    start_date,
    delivery,
    (delivery - start_date)::INTEGER AS nights,
    count(*) AS sessions,
    100 * arrived AS arrived_percentage
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY start_date ORDER BY delivery) AS arrived
    FROM typed_streams
    WHERE start_date IS NOT NULL
)
GROUP BY start_date, delivery, arrived
