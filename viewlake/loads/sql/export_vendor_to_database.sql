WITH named AS (SELECT * FROM authors WHERE metadata.name IS NOT NULL)
SELECT 'books' AS table_name, count(*) AS row_count, count(DISTINCT name) AS distinct_keys
FROM books
UNION ALL
SELECT 'authors', count(DISTINCT metadata.name), count(DISTINCT metadata.name) FROM named
UNION ALL
SELECT 'nationalities', count(*), count(DISTINCT name)
FROM (SELECT metadata.name, unnest(nationalities) AS item FROM named)
WHERE item.label IS NULL OR item.label NOT IN ('', 'None')
UNION ALL
SELECT 'reviews', count(*), count(*) FROM reviews
UNION ALL
SELECT 'reviews_books', coalesce(sum(len(books)), 0)::BIGINT, count(*) FILTER (len(books) > 0)
FROM reviews
UNION ALL
SELECT 'reviews_movies', coalesce(sum(len(movies)), 0)::BIGINT, count(*) FILTER (len(movies) > 0)
FROM reviews
