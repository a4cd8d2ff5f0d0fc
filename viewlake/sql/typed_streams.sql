-- The sessions with their times parsed and NaN sizes as null.
SELECT *, date_diff('second', start_ts, end_ts) AS duration_s, start_ts::DATE AS start_date
FROM (
    SELECT
        * REPLACE (CASE WHEN NOT isnan(size_mb) THEN size_mb END AS size_mb),
        CASE WHEN start_at >= '0001' AND start_at ~ '(?s)\d{4}-\d\d-\d\d.\d\d:\d\d:\d\d.*'
            THEN try_strptime(start_at[1:10] || ' ' || start_at[12:19], '%Y-%m-%d %H:%M:%S')
        END AS start_ts,
        CASE WHEN end_at >= '0001' AND end_at ~ '(?s)\d{4}-\d\d-\d\d.\d\d:\d\d:\d\d.*'
            THEN try_strptime(end_at[1:10] || ' ' || end_at[12:19], '%Y-%m-%d %H:%M:%S')
        END AS end_ts
    FROM streams
)
