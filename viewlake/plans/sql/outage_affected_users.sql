SELECT count(DISTINCT user_email) AS affected_users
FROM typed_streams
WHERE movie_title = 'The Velmorrow Tide'
    AND start_ts < '2021-12-25 12:00:00' AND end_ts > '2021-12-25 07:00:00'
