WITH newest AS (
    SELECT name, {'pages': pages, 'author': author, 'publisher': publisher} AS sent
    FROM book_snapshots
    WHERE delivery = (SELECT max(delivery) FROM book_snapshots)
    QUALIFY count(name) OVER (PARTITION BY name) = 1
)
SELECT
    name,
    unnest(coalesce(sent, kept)),
    CASE
        WHEN kept IS NULL THEN 'inserted'
        WHEN sent IS NULL THEN 'retained'
        WHEN sent IS NOT DISTINCT FROM kept THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM (SELECT name, {'pages': pages, 'author': author, 'publisher': publisher} AS kept FROM books)
FULL JOIN newest USING (name)
