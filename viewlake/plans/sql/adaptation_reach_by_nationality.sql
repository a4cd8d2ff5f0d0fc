SELECT
    label,
    date_trunc('month', start_date)::DATE AS month,
    count(DISTINCT movie_title) AS movies,
    count(*) AS sessions,
    count(DISTINCT user_email) AS viewers
FROM typed_streams
JOIN (
    SELECT DISTINCT movie, label
    FROM review_pairs
    JOIN books ON book = upper(name)
    JOIN author_labels USING (author)
) ON movie = upper(movie_title)
WHERE start_date IS NOT NULL
GROUP BY ALL
