-- All delta latencies of each month and entity, which the percentiles summarise.
SELECT date_trunc('month', timezone('UTC', started_at))::DATE AS month, entity_type,
       list(delta_latency_seconds ORDER BY delta_latency_seconds) AS latencies
FROM ${mart_run_performance} JOIN (SELECT DISTINCT run_id, entity_type FROM ingestion_log) USING (run_id)
WHERE delta_latency_seconds IS NOT NULL
GROUP BY ALL
