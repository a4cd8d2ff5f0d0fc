WITH ratings AS (
    SELECT
        movie,
        count(*) AS reviews,
        avg(rating.rate) FILTER (rating.rate BETWEEN 1 AND 5) AS mean_rate,
        bool_or(len(books) > 0) AS book_based
    FROM (SELECT *, unnest(list_distinct([m.title FOR m IN movies])) AS movie FROM reviews)
    GROUP BY movie
)
SELECT
    title,
    coalesce(reviews, 0) AS reviews,
    mean_rate,
    coalesce(book_based, false) AS book_based,
    count(duration_s) AS sessions,
    avg((duration_s >= 30 * duration_mins)::INTEGER) AS half_watched_share
FROM movies
LEFT JOIN ratings ON movie = upper(title)
LEFT JOIN typed_streams ON movie_title = title
GROUP BY ALL
