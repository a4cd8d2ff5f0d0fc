SELECT
    'users' AS table_name,
    count(*) AS row_count,
    count(DISTINCT email) AS distinct_keys,
    NULL::DOUBLE AS total_size_mb
FROM users
UNION ALL
SELECT 'movies', count(*), count(DISTINCT title), sum(size_mb::DOUBLE) FROM movies
UNION ALL
SELECT 'streams', count(*), count(DISTINCT movie_title), sum(size_mb) FROM typed_streams
