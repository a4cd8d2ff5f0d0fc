WITH sound AS (
    SELECT delivery, name, (pages, author, publisher) AS fields
    FROM book_snapshots
    QUALIFY count(name) OVER (PARTITION BY delivery, name) = 1
),
nights AS (
    SELECT delivery AS night, lag(delivery) OVER (ORDER BY delivery) AS eve
    FROM (SELECT DISTINCT delivery FROM book_snapshots)
),
counted AS (
    SELECT
        night,
        (SELECT count(*) FROM sound WHERE delivery = eve) AS books_before,
        count(later.name) AS books,
        count(earlier.name) AS in_both,
        count(earlier.name) FILTER (earlier.fields IS DISTINCT FROM later.fields) AS changed
    FROM nights
    LEFT JOIN sound AS later ON later.delivery = night
    LEFT JOIN sound AS earlier ON earlier.delivery = eve AND earlier.name = later.name
    GROUP BY night, eve
)
SELECT
    night AS delivery,
    books,
    books - in_both AS appeared,
    changed,
    books_before - in_both AS vanished
FROM counted
WHERE books + books_before > 0
