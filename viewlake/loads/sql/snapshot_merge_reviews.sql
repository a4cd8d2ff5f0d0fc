SELECT
    sha256(to_json(struct_pack(content, rating, books, movies, updated, created))::VARCHAR)
    || '-' || copy_no AS review_id,
    copy_no,
    content.text AS text,
    rating.rate AS rate,
    created,
    updated,
    min(delivery) AS first_seen,
    max(delivery) AS last_seen,
    max(delivery) < (SELECT max(delivery) FROM review_snapshots) AS retained
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY content, rating, books, movies, updated, created, delivery
        ) AS copy_no
    FROM review_snapshots
)
GROUP BY content, rating, books, movies, updated, created, copy_no
