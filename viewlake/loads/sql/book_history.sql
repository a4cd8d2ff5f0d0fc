WITH sound AS (
    FROM book_snapshots QUALIFY count(name) OVER (PARTITION BY delivery, name) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY name ORDER BY delivery)
        - row_number() OVER (PARTITION BY name, pages, author, publisher ORDER BY delivery) AS run
    FROM sound
)
SELECT
    name,
    min(delivery) AS valid_from,
    lead(min(delivery)) OVER (PARTITION BY name ORDER BY min(delivery)) AS valid_to,
    pages,
    author,
    publisher,
    max(delivery) AS last_seen
FROM runs
GROUP BY name, pages, author, publisher, run
