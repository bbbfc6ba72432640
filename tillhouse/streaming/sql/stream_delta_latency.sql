-- The time from each accepted delta's verdict to its first completed load.
SELECT DISTINCT validation_id, entity_type, loaded_at,
       (epoch_us(loaded_at) - epoch_us(validation_timestamp)) / 1e6 AS latency_seconds,
       CASE WHEN loaded_at IS NULL THEN 'waiting' WHEN latency_seconds < 300 THEN 'on_time' ELSE 'late' END AS state
FROM validation_log LEFT JOIN (
    SELECT validation_id, min(completed_at) AS loaded_at
    FROM ingestion_log WHERE status IN ('SUCCESS', 'PARTIAL') GROUP BY ALL
) USING (validation_id)
WHERE validation_status = 'PASS' AND load_type = 'delta'
