SELECT column_name, value, count(*) AS sessions
FROM (
    SELECT
        unnest(['movie_title', 'user_email']) AS column_name,
        unnest([movie_title, user_email]) AS value
    FROM streams
)
WHERE value IS NOT NULL
GROUP BY ALL
HAVING 200 * count(*) >= (SELECT count(*) FROM streams)
