-- Each CSV line with its fields and its file's header; either is null if it is no record.
SELECT
    *,
    first_value(fields) OVER in_file AS header,
    row_number() OVER in_file = 1 AS is_header
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM landing_lines
    WHERE feed IN ('users', 'movies', 'streams')
)
WINDOW in_file AS (PARTITION BY feed, delivery, file_name ORDER BY line_no)
