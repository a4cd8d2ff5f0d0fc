SELECT
    outage_id,
    count(start_ts) AS sessions,
    count(*) FILTER (start_ts < began_at) AS started_before,
    count(DISTINCT user_email) AS affected_users
FROM outages
LEFT JOIN typed_streams
    ON typed_streams.movie_title = outages.movie_title
    AND coalesce(ended_at, 'infinity') > began_at
    AND start_ts < coalesce(ended_at, 'infinity')
    AND end_ts > began_at
GROUP BY outage_id
