SELECT 100.0 * count(movie) / nullif(count(*), 0) AS percentage
FROM (SELECT DISTINCT movie_title FROM streams WHERE movie_title IS NOT NULL)
LEFT JOIN book_based_movies ON upper(movie_title) = movie
