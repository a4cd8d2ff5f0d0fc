-- Each author's known nationality labels.
SELECT DISTINCT author, item.label AS label
FROM (SELECT metadata.name AS author, unnest(nationalities) AS item FROM authors)
WHERE item.label NOT IN ('', 'None')
