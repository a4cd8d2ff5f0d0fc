-- Storing the staged feeds makes the keys of authors and reviews, so those can only be sound.
WITH violations AS (
    SELECT 'users' AS table_name, count(*) AS n FROM users GROUP BY email HAVING count(email) <> 1
    UNION ALL
    SELECT 'movies', count(*) FROM movies GROUP BY title HAVING count(title) <> 1
    UNION ALL
    SELECT 'books', count(*) FROM books GROUP BY name HAVING count(name) <> 1
    UNION ALL
    SELECT 'streams', count(*)
    FROM streams
    ANTI JOIN users ON email = user_email
    WHERE user_email IS NOT NULL
    GROUP BY user_email
)
SELECT keys.*, count(n) AS bad_values, coalesce(sum(n), 0)::BIGINT AS bad_rows
FROM (
    VALUES
        ('users', 'email', 'primary'),
        ('movies', 'title', 'primary'),
        ('books', 'name', 'primary'),
        ('authors', 'name', 'primary'),
        ('reviews', 'id', 'primary'),
        ('streams', 'user_email', 'foreign'),
        ('nationalities', 'author', 'foreign'),
        ('reviews_books', 'review_id', 'foreign'),
        ('reviews_movies', 'review_id', 'foreign')
) AS keys(table_name, column_name, kind)
LEFT JOIN violations USING (table_name)
GROUP BY ALL
