WITH changes AS (
    SELECT user_email, unnest([start_ts, end_ts]) AS instant, unnest([1, -1]) AS change
    FROM (
        SELECT DISTINCT user_email, movie_title, start_ts, end_ts
        FROM typed_streams
        WHERE user_email IS NOT NULL AND duration_s > 0
    )
),
levels AS (
    SELECT
        user_email,
        sum(sum(change)) OVER in_time AS running,
        date_diff('second', instant, lead(instant) OVER in_time) AS lasts_s
    FROM changes
    GROUP BY user_email, instant
    WINDOW in_time AS (PARTITION BY user_email ORDER BY instant)
)
SELECT user_email, max(running)::BIGINT AS peak_sessions, sum(lasts_s)::BIGINT AS overlap_s
FROM levels
WHERE running >= 2
GROUP BY user_email
