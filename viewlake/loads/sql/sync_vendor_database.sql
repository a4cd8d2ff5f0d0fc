WITH book_records AS (
    SELECT 'books' AS feed, name, delivery, to_json((pages, author, publisher)) AS content,
        0 AS children
    FROM book_snapshots
    QUALIFY count(name) OVER (PARTITION BY name, delivery) = 1
), cleaned_authors AS (
    SELECT metadata, delivery, coalesce(list_sort([
        to_json((n.id, n.label, n.slug))::VARCHAR FOR n IN nationalities
        IF n.label IS NULL OR n.label NOT IN ('', 'None')]), []) AS listed
    FROM author_snapshots
    QUALIFY count(metadata.name) OVER (PARTITION BY metadata.name, delivery) = 1
), records AS (
    SELECT * FROM book_records
    UNION ALL
    SELECT 'authors', metadata.name, delivery,
        to_json((metadata.birth_date, metadata.died_at, listed)), len(listed)
    FROM cleaned_authors
), changed AS (
    SELECT *, lag(content) OVER nights AS former, lag(children) OVER nights AS former_children
    FROM records
    WINDOW nights AS (PARTITION BY feed, name ORDER BY delivery)
    QUALIFY content::VARCHAR IS DISTINCT FROM former::VARCHAR
), review_copies AS (
    SELECT to_json((content, rating, books, movies, updated, created))::VARCHAR AS document,
        delivery, count(*) AS copies,
        coalesce(max(len(books)), 0) AS book_rows, coalesce(max(len(movies)), 0) AS movie_rows
    FROM review_snapshots
    GROUP BY document, delivery
), new_reviews AS (
    SELECT *, greatest(0, copies - coalesce(max(copies) OVER (PARTITION BY document
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS added
    FROM review_copies
), changes(table_name, delivery, written, removed) AS (
    SELECT feed, delivery, 1, (former IS NOT NULL)::INTEGER FROM changed
    UNION ALL SELECT 'nationalities', delivery, children, coalesce(former_children, 0)
        FROM changed WHERE feed = 'authors'
    UNION ALL SELECT 'books', delivery, 0, 0 FROM book_snapshots
    UNION ALL SELECT unnest(['authors', 'nationalities']), delivery, 0, 0 FROM author_snapshots
    UNION ALL SELECT 'reviews', delivery, added, 0 FROM new_reviews
    UNION ALL SELECT 'reviews_books', delivery, added * book_rows, 0 FROM new_reviews
    UNION ALL SELECT 'reviews_movies', delivery, added * movie_rows, 0 FROM new_reviews
)
SELECT table_name, delivery, sum(written)::BIGINT AS rows_written,
    sum(removed)::BIGINT AS rows_removed,
    (sum(sum(written - removed)) OVER (PARTITION BY table_name ORDER BY delivery))::BIGINT
        AS row_count
FROM changes
GROUP BY table_name, delivery
