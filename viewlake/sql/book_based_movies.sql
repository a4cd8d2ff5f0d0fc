-- The movie titles of the reviews that list any book.
SELECT DISTINCT unnest(list_distinct([m.title FOR m IN movies])) AS movie
FROM reviews
WHERE len(books) > 0
