SELECT
    movie_title,
    user_email,
    size_mb,
    start_at,
    end_at,
    count(*) AS copies,
    count(DISTINCT delivery) AS deliveries,
    min(delivery) AS first_delivery,
    max(delivery) AS last_delivery
FROM typed_streams
GROUP BY ALL
HAVING count(*) > 1
