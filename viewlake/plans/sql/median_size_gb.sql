SELECT median(size_mb) / 1024 AS median_size_gb FROM typed_streams
