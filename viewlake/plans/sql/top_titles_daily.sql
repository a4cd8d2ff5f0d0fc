SELECT
    start_date,
    (row_number() OVER (PARTITION BY start_date ORDER BY viewers DESC, movie_title))::INTEGER
        AS place,
    movie_title,
    viewers,
    movie IS NOT NULL AS book_based
FROM (
    SELECT start_date, movie_title, count(DISTINCT user_email) AS viewers
    FROM typed_streams
    WHERE start_date IS NOT NULL AND movie_title IS NOT NULL AND user_email IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN book_based_movies ON movie = upper(movie_title)
QUALIFY place <= 10
