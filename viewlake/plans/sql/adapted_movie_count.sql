SELECT count(DISTINCT movie_title) AS movies
FROM (
    SELECT DISTINCT movie_title
    FROM typed_streams
    WHERE start_date BETWEEN '2021-12-01' AND '2021-12-31'
)
JOIN review_pairs ON movie = upper(movie_title)
JOIN books ON book = upper(name)
JOIN author_labels USING (author)
WHERE label = 'Singaporeans'
