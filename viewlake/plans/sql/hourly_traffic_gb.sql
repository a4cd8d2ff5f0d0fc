WITH pieces AS (
    SELECT
        *,
        CASE WHEN start_ts IS NOT NULL THEN date_diff(
            'second', greatest(start_ts, hour_start), least(end_ts, hour_start + INTERVAL 1 HOUR)
        ) END AS overlap_s
    FROM range(TIMESTAMP '2021-12-01', TIMESTAMP '2022-01-01', INTERVAL 1 HOUR) AS hours(hour_start)
    LEFT JOIN (SELECT * FROM typed_streams WHERE duration_s > 0)
        ON start_ts < hour_start + INTERVAL 1 HOUR AND end_ts > hour_start
)
SELECT
    hour_start,
    count(overlap_s) AS sessions,
    coalesce(sum(overlap_s), 0)::BIGINT AS viewing_s,
    coalesce(sum(size_mb * overlap_s / duration_s), 0) / 1024 AS size_gb
FROM pieces
GROUP BY hour_start
