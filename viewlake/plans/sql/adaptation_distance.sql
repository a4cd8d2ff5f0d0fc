WITH RECURSIVE links AS (
    SELECT DISTINCT title, name
    FROM review_pairs
    JOIN movies ON movie = upper(title)
    JOIN books ON book = upper(name)
),
reached(title, steps) USING KEY (title) AS (
    SELECT title, 0 FROM movies WHERE title = 'The Velmorrow Tide'
    UNION ALL
    SELECT DISTINCT other.title, steps + 1
    FROM reached
    JOIN links AS own USING (title)
    JOIN links AS other USING (name)
    WHERE other.title NOT IN (SELECT title FROM recurring.reached)
)
SELECT * FROM reached
