WITH sound AS (
    SELECT
        metadata.*,
        delivery,
        list_sort([
            {'label': n.label, 'id': n.id, 'slug': n.slug}
            FOR n IN coalesce(nationalities, [])
            IF n.label IS NULL OR n.label NOT IN ('', 'None')
        ]) AS items
    FROM (
        FROM author_snapshots WHERE delivery = (SELECT max(delivery) FROM author_snapshots)
        UNION ALL BY NAME
        FROM authors
    )
    QUALIFY count(metadata.name) OVER (PARTITION BY delivery, metadata.name) = 1
)
SELECT
    name,
    birth_date,
    died_at,
    len(items) AS nationality_rows,
    coalesce(array_to_string([n.label FOR n IN items], '|'), '') AS labels,
    CASE
        WHEN count(*) OVER sides = 1 AND delivery IS NULL THEN 'retained'
        WHEN count(*) OVER sides = 1 THEN 'inserted'
        WHEN count(DISTINCT (birth_date, died_at, items)) OVER sides = 1 THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM sound
WINDOW sides AS (PARTITION BY name)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY delivery NULLS LAST) = 1
