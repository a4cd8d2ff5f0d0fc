WITH declared(table_name, column_name, is_text) AS (
    VALUES
        ('users', 'email', true), ('users', 'first_name', true), ('users', 'last_name', true),
        ('movies', 'title', true), ('movies', 'duration_mins', false),
        ('movies', 'original_language', true), ('movies', 'size_mb', false),
        ('streams', 'movie_title', true), ('streams', 'user_email', true),
        ('streams', 'size_mb', false), ('streams', 'start_at', true),
        ('streams', 'end_at', true), ('streams', 'delivery', false),
        ('books', 'name', true), ('books', 'pages', false),
        ('books', 'author', true), ('books', 'publisher', true)
),
cells AS (
    SELECT 'users' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM users)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'movies', * FROM (SELECT COLUMNS(*)::VARCHAR FROM movies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'streams', * FROM (SELECT COLUMNS(*)::VARCHAR FROM typed_streams)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'books', * FROM (SELECT COLUMNS(*)::VARCHAR FROM books)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(cells.table_name) AS row_count,
    count(cells.table_name) - count(cell) AS missing,
    count(DISTINCT cell) AS distinct_values,
    CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank,
    CASE WHEN is_text THEN max(length(cell))::INTEGER END AS max_length
FROM declared
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
