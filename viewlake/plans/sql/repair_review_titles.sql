-- Edits are counted in code points, which DuckDB's levenshtein does not do.
WITH missed AS (
    SELECT cited_title, count(*) AS mentions, upper(trim(cited_title, ' ')) AS cleaned
    FROM (SELECT unnest([m.title FOR m IN movies]) AS cited_title FROM reviews)
    WHERE trim(cited_title, ' ') <> '' AND cited_title NOT IN (SELECT upper(title) FROM movies)
    GROUP BY cited_title
),
cuts AS (
    SELECT cited_title, cleaned, unnest(range(length(cleaned) + 1)) AS i FROM missed
),
catalogue_cuts AS (
    SELECT title, upper(title) AS movie, unnest(range(length(upper(title)) + 1)) AS j FROM movies
),
candidates AS (
    SELECT cited_title, title, (cleaned <> movie)::INTEGER AS distance
    FROM (SELECT *, unnest([cleaned[i + 1:], cleaned[i + 2:]]) AS rest FROM cuts) AS cited
    JOIN (SELECT *, unnest([movie[j + 1:], movie[j + 2:]]) AS rest FROM catalogue_cuts) AS known
        ON left(cleaned, i) = left(movie, j) AND cited.rest = known.rest
)
SELECT cited_title, mentions, title, distance
FROM missed
LEFT JOIN candidates USING (cited_title)
QUALIFY row_number() OVER (PARTITION BY cited_title ORDER BY distance, title) = 1
