WITH viewing AS (
    SELECT movie_title, count(*) AS sessions, sum(size_mb) AS size_mb
    FROM typed_streams
    GROUP BY movie_title
),
links AS (
    SELECT DISTINCT author, name, movie_title
    FROM review_pairs
    JOIN books ON book = upper(name)
    JOIN viewing ON movie = upper(movie_title)
),
audience AS (
    SELECT author, count(*) AS movies, sum(sessions) AS sessions, sum(size_mb) AS size_mb
    FROM (SELECT DISTINCT author, movie_title FROM links)
    JOIN viewing USING (movie_title)
    GROUP BY author
)
SELECT
    author,
    (SELECT count(*) FROM books WHERE books.author = known.author) AS books,
    (SELECT count(DISTINCT name) FROM links WHERE links.author = known.author) AS streamed_books,
    coalesce(movies, 0) AS movies,
    coalesce(sessions, 0)::BIGINT AS sessions,
    coalesce(size_mb, 0) / 1024 AS size_gb
FROM (SELECT DISTINCT metadata.name AS author FROM authors WHERE metadata.name IS NOT NULL) AS known
LEFT JOIN audience USING (author)
