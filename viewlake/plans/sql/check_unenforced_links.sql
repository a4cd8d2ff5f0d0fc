SELECT link, value, count(*) AS occurrences
FROM (
    SELECT 'stream_movie' AS link, movie_title AS value
    FROM streams
    ANTI JOIN movies ON title = movie_title
    UNION ALL
    SELECT 'stream_review', movie_title
    FROM streams
    ANTI JOIN (SELECT unnest(movies) AS cited FROM reviews) ON cited.title = upper(movie_title)
    UNION ALL
    SELECT 'review_book', cited.metadata.title
    FROM (SELECT unnest(books) AS cited FROM reviews)
    ANTI JOIN books ON upper(name) = cited.metadata.title
    UNION ALL
    SELECT 'book_author', author
    FROM books
    ANTI JOIN authors ON metadata.name = author
)
WHERE value IS NOT NULL
GROUP BY ALL
