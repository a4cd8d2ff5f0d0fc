SELECT first_name, last_name, user_email
FROM typed_streams
JOIN users ON email = user_email
WHERE movie_title = 'The Velmorrow Tide'
    AND start_ts >= '2021-12-25 07:00:00' AND start_ts < '2021-12-25 12:00:00'
