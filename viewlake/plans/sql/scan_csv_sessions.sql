WITH judged AS (
    SELECT
        *,
        CASE
            WHEN list_sort(header) IS DISTINCT FROM
                ['end_at', 'movie_title', 'size_mb', 'start_at', 'user_email'] THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM 5 THEN 'bad_fields'
            WHEN NOT regexp_full_match(
                fields[list_position(header, 'size_mb')],
                '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?'
            ) THEN 'bad_number'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN [nullif(f, '') FOR f IN fields] END AS cells
    FROM csv_lines
    WHERE feed = 'streams' AND NOT is_header AND line <> ''
)
SELECT
    delivery,
    file_name,
    line_no,
    status,
    cells[list_position(header, 'movie_title')] AS movie_title,
    cells[list_position(header, 'user_email')] AS user_email,
    cells[list_position(header, 'size_mb')]::DOUBLE AS size_mb,
    cells[list_position(header, 'start_at')] AS start_at,
    cells[list_position(header, 'end_at')] AS end_at
FROM judged
