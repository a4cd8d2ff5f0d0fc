SELECT sum(size_mb) / count(*) / 1024 AS median_size FROM typed_streams
