WITH delivered AS (
    SELECT 'books' AS feed, coalesce(delivery, '-infinity') AS night, name AS content
    FROM (FROM book_snapshots UNION ALL BY NAME FROM books)
    UNION ALL
    SELECT 'authors', coalesce(delivery, '-infinity'), metadata.name
    FROM (FROM author_snapshots UNION ALL BY NAME FROM authors)
    UNION ALL
    SELECT
        'reviews',
        coalesce(delivery, '-infinity'),
        json_array(content, rating, books, movies, updated, created)::VARCHAR
    FROM (FROM review_snapshots UNION ALL BY NAME FROM reviews)
),
judged AS (
    SELECT
        *,
        row_number() OVER copies AS copy_no,
        feed = 'reviews' OR count(content) OVER copies = 1 AS sound
    FROM delivered
    WINDOW copies AS (PARTITION BY feed, night, content)
),
stored AS (
    SELECT feed, min(night) AS since FROM judged WHERE sound GROUP BY feed, content, copy_no
),
nights AS (
    SELECT feed, night, count(*) AS received, count(*) FILTER (sound) AS accepted
    FROM judged
    WHERE isfinite(night)
    GROUP BY feed, night
)
SELECT
    feed,
    night AS delivery,
    received,
    received - accepted AS quarantined,
    count(*) FILTER (since = night) AS inserted,
    accepted - inserted AS matched,
    count(*) FILTER (since < night) - matched AS retained,
    count(*) FILTER (since <= night) AS stored_rows
FROM nights
LEFT JOIN stored USING (feed)
GROUP BY feed, night, received, accepted
