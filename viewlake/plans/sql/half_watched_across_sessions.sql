WITH pieces AS (
    SELECT
        *,
        max(end_ts) OVER (
            PARTITION BY user_email, movie_title ORDER BY start_ts
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_to
    FROM typed_streams
    JOIN movies ON title = movie_title
    WHERE user_email IS NOT NULL AND duration_s > 0 AND duration_mins > 0
        AND start_date BETWEEN '2021-12-25' AND '2021-12-31'
)
SELECT
    user_email,
    movie_title,
    sum(greatest(date_diff('second', greatest(start_ts, covered_to), end_ts), 0))::BIGINT
        AS watched_s,
    bool_or(duration_s >= 30 * duration_mins) AS in_one_session
FROM pieces
GROUP BY user_email, movie_title, duration_mins
HAVING watched_s >= 30 * duration_mins
