-- Cost, spend so far and delta latency of every run.
SELECT run_id, started_at, bytes_processed * 5 / pow(2, 40) AS cost_usd,
       sum(bytes_processed) OVER (ORDER BY started_at, run_id) * 5 / pow(2, 40) AS cumulative_cost_usd,
       100 * cumulative_cost_usd / 200 AS budget_used_percent,
       CASE WHEN load_type = 'delta' AND status IN ('SUCCESS', 'PARTIAL')
            THEN (epoch_us(completed_at) - epoch_us(validation_timestamp)) / 1e6 END AS delta_latency_seconds,
       delta_latency_seconds < 300 AS within_target
FROM (SELECT DISTINCT * FROM ingestion_log)
LEFT JOIN (SELECT DISTINCT validation_id, validation_timestamp FROM validation_log) USING (validation_id)
