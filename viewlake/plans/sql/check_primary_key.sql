SELECT
    'books' AS feed,
    delivery,
    name,
    count(*) AS row_count,
    count(DISTINCT (pages, author, publisher)) AS versions
FROM book_snapshots
GROUP BY delivery, name
HAVING name IS NULL OR count(*) > 1
UNION ALL
SELECT 'authors', delivery, name, count(*), count(DISTINCT (metadata, nationalities))
FROM (SELECT *, metadata.name AS name FROM author_snapshots)
GROUP BY delivery, name
HAVING name IS NULL OR count(*) > 1
