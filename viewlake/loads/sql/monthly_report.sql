SELECT
    (
        SELECT 100.0 * count(movie) / nullif(count(*), 0)
        FROM (SELECT DISTINCT movie_title FROM streams WHERE movie_title IS NOT NULL)
        LEFT JOIN book_based_movies ON upper(movie_title) = movie
    ) AS percentage,
    (
        SELECT count(DISTINCT user_email)
        FROM typed_streams
        WHERE movie_title = 'The Velmorrow Tide'
            AND start_ts < '2021-12-25 12:00:00' AND end_ts > '2021-12-25 07:00:00'
    ) AS affected_users,
    (
        SELECT count(DISTINCT movie_title)
        FROM typed_streams
        WHERE start_date BETWEEN '2021-12-01' AND '2021-12-31' AND upper(movie_title) IN (
            SELECT movie
            FROM review_pairs
            JOIN books ON book = upper(name)
            JOIN author_labels USING (author)
            WHERE label = 'Singaporeans'
        )
    ) AS movies,
    (SELECT avg(duration_s) FROM typed_streams) AS average_duration,
    (SELECT median(size_mb) / 1024 FROM typed_streams) AS median_size_gb,
    (
        SELECT count(DISTINCT user_email)
        FROM typed_streams
        JOIN movies ON title = movie_title
        WHERE start_date BETWEEN '2021-12-25' AND '2021-12-31' AND duration_s >= 30 * duration_mins
    ) AS users
