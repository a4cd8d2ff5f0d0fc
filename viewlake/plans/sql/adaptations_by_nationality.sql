SELECT DISTINCT movie_title, movie, book
FROM (
    SELECT DISTINCT movie_title
    FROM typed_streams
    WHERE start_ts >= '2021-12-01 00:00:00' AND start_ts < '2021-12-31 23:59:00'
)
JOIN review_pairs ON movie = upper(movie_title)
JOIN books ON book = upper(name)
JOIN author_labels USING (author)
WHERE label = 'Singaporeans'
ORDER BY movie_title
