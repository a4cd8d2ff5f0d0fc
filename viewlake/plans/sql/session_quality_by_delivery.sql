SELECT
    delivery,
    count(*) AS sessions,
    count(*) FILTER (start_ts IS NULL) AS bad_start,
    count(*) FILTER (end_ts IS NULL) AS bad_end,
    count(*) FILTER (duration_s < 0) AS negative_duration,
    count(*) FILTER (size_mb IS NULL) AS missing_size,
    count(*) FILTER (delivery > end_ts::DATE + 1) AS late,
    min(start_ts) AS first_start,
    max(start_ts) AS last_start
FROM typed_streams
GROUP BY delivery
