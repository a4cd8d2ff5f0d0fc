SELECT
    user_email,
    count(*) AS sessions,
    min(delivery) AS first_delivery,
    max(delivery) AS last_delivery
FROM streams
ANTI JOIN users ON email = user_email
WHERE user_email IS NOT NULL
GROUP BY user_email
