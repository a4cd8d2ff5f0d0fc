SELECT
    movie_title,
    user_email,
    count(*) AS sessions,
    sum(duration_s)::BIGINT AS duration_s,
    sum(size_mb) AS size_mb
FROM typed_streams
GROUP BY ALL
ORDER BY movie_title NULLS LAST, user_email NULLS LAST
