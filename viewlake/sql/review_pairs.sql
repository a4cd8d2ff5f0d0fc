-- Each review's rate with each different movie and book title that it lists together.
SELECT rate, movie, unnest(book_titles) AS book
FROM (
    SELECT
        rating.rate AS rate,
        unnest(list_distinct([m.title FOR m IN movies])) AS movie,
        list_distinct([b.metadata.title FOR b IN books]) AS book_titles
    FROM reviews
)
