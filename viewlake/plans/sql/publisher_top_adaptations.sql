SELECT
    publisher,
    (row_number() OVER (PARTITION BY publisher ORDER BY sum(n) DESC, name))::INTEGER AS place,
    name AS book,
    count(*) AS movies,
    sum(n)::BIGINT AS sessions
FROM (SELECT DISTINCT movie, book FROM review_pairs) AS pairs
JOIN books ON pairs.book = upper(name)
JOIN (
    SELECT movie_title, count(*) AS n
    FROM typed_streams
    WHERE start_date BETWEEN '2021-12-01' AND '2021-12-31'
    GROUP BY movie_title
) ON movie = upper(movie_title)
WHERE publisher IS NOT NULL
GROUP BY publisher, name
QUALIFY place <= 3
