SELECT avg(duration_s) AS average_duration FROM typed_streams
