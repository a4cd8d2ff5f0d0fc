WITH RECURSIVE links AS (
    SELECT DISTINCT title, name
    FROM review_pairs
    JOIN movies ON movie = upper(title)
    JOIN books ON book = upper(name)
),
edges AS (
    SELECT 'movie' AS kind, title AS name, 'book' AS next_kind, name AS next_name FROM links
    UNION ALL
    SELECT 'book', name, 'movie', title FROM links
),
members(kind, name, family) USING KEY (kind, name) AS (
    SELECT DISTINCT 'movie', title, title FROM links
    UNION ALL
    SELECT next_kind, next_name, min(changed.family)
    FROM members AS changed
    JOIN edges USING (kind, name)
    LEFT JOIN recurring.members AS known ON known.kind = next_kind AND known.name = next_name
    WHERE known.family IS NULL OR changed.family < known.family
    GROUP BY next_kind, next_name
)
SELECT
    *,
    count(*) FILTER (kind = 'movie') OVER (PARTITION BY family) AS family_movies,
    count(*) FILTER (kind = 'book') OVER (PARTITION BY family) AS family_books
FROM members
