WITH sound AS (
    SELECT
        metadata.*,
        delivery,
        list_sort([
            {'label': n.label, 'id': n.id, 'slug': n.slug}
            FOR n IN coalesce(nationalities, [])
            IF n.label IS NULL OR n.label NOT IN ('', 'None')
        ]) AS items
    FROM author_snapshots
    QUALIFY count(metadata.name) OVER (PARTITION BY delivery, metadata.name) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY name ORDER BY delivery)
        - row_number() OVER (PARTITION BY name, birth_date, died_at, items ORDER BY delivery) AS run
    FROM sound
)
SELECT
    name,
    min(delivery) AS valid_from,
    lead(min(delivery)) OVER (PARTITION BY name ORDER BY min(delivery)) AS valid_to,
    birth_date,
    died_at,
    len(items) AS nationality_rows,
    coalesce(array_to_string([n.label FOR n IN items], '|'), '') AS labels,
    max(delivery) AS last_seen
FROM runs
GROUP BY name, birth_date, died_at, items, run
