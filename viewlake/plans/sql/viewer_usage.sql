WITH favourites AS (
    SELECT user_email AS email, original_language AS top_language
    FROM streams
    JOIN movies ON title = movie_title
    WHERE original_language IS NOT NULL
    GROUP BY user_email, original_language
    QUALIFY row_number() OVER (PARTITION BY user_email ORDER BY count(*) DESC, top_language) = 1
)
SELECT
    email,
    count(user_email) AS sessions,
    count(DISTINCT movie_title) AS titles,
    coalesce(sum(duration_s), 0)::BIGINT AS duration_s,
    max(start_ts) AS last_start,
    top_language
FROM users
LEFT JOIN favourites USING (email)
LEFT JOIN typed_streams ON user_email = email
GROUP BY email, top_language
