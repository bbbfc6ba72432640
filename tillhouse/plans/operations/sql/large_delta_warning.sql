-- Accepted deltas of more than twice the median size.
SELECT validation_id, bucket_name, entity_type, filename, file_size_bytes,
       median(file_size_bytes) OVER (PARTITION BY bucket_name, entity_type) AS median_bytes,
       file_size_bytes / median_bytes AS size_ratio
FROM (SELECT DISTINCT * FROM validation_log)
WHERE validation_status = 'PASS' AND load_type = 'delta' AND entity_type IS NOT NULL
QUALIFY median_bytes > 0 AND file_size_bytes > 2 * median_bytes
