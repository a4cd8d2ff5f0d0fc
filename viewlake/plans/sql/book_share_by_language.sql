SELECT
    original_language,
    count(DISTINCT title) AS titles,
    count(*) AS sessions,
    100.0 * count(DISTINCT title) FILTER (movie IS NOT NULL) / count(DISTINCT title)
        AS title_percentage,
    100.0 * count(movie) / count(*) AS session_percentage
FROM streams
JOIN movies ON title = movie_title
LEFT JOIN book_based_movies ON movie = upper(title)
GROUP BY original_language
