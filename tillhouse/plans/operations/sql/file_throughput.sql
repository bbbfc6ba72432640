-- Each checked file's speed and final place.
SELECT validation_id, filename, validation_status, file_size_bytes, processing_time_ms,
       CASE WHEN file_size_bytes IS NULL OR processing_time_ms IS NULL THEN NULL
            WHEN processing_time_ms <= 0 THEN 0
            ELSE (file_size_bytes / 1048576) / (processing_time_ms / 1000) END AS throughput_mb_per_second,
       destination_path
FROM (SELECT DISTINCT * FROM validation_log) LEFT JOIN (
    SELECT validation_id, last(destination_path ORDER BY routed_at) AS destination_path
    FROM routing_log WHERE success GROUP BY ALL
) USING (validation_id)
