WITH used AS (
    SELECT 'movie_title' AS column_name, movie_title AS value FROM streams
    UNION ALL
    SELECT 'user_email', user_email FROM streams
),
known AS (
    SELECT 'movie_title' AS known_as, title AS spelling FROM movies
    UNION ALL
    SELECT 'user_email', email FROM users
)
SELECT
    column_name,
    value,
    sessions,
    count(spelling) AS candidates,
    CASE WHEN candidates = 1 THEN min(spelling) END AS proposal
FROM (SELECT *, count(*) AS sessions FROM used WHERE value IS NOT NULL GROUP BY ALL)
LEFT JOIN known
    ON known_as = column_name AND upper(trim(spelling, ' ')) = upper(trim(value, ' '))
GROUP BY column_name, value, sessions
HAVING count(*) FILTER (spelling = value) = 0
