WITH changes AS (
    SELECT movie_title, unnest([start_ts, end_ts]) AS instant, unnest([1, -1]) AS change
    FROM typed_streams
    WHERE movie_title IS NOT NULL AND duration_s > 0
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY movie_title ORDER BY instant) AS running FROM changes
)
SELECT movie_title, running::BIGINT AS peak_sessions, instant AS peak_at
FROM levels
QUALIFY row_number() OVER (PARTITION BY movie_title ORDER BY running DESC, instant) = 1
