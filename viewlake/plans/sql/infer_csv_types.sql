SELECT
    feed,
    delivery,
    column_name,
    CASE
        WHEN bool_and(regexp_full_match(nullif(cell, ''), '[+-]?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(
            regexp_full_match(nullif(cell, ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        ) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (cell <> '') AS filled_values,
    count(*) FILTER (cell = '') AS empty_values
FROM (
    SELECT
        feed,
        delivery,
        unnest(header) AS column_name,
        unnest(CASE WHEN NOT is_header AND line <> '' THEN fields END) AS cell
    FROM csv_lines
    WHERE len(fields) = len(header)
)
GROUP BY feed, delivery, column_name
