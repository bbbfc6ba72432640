-- The latest run and the latest success of each entity.
SELECT entity_type, timezone('UTC', max(started_at))::DATE AS latest_run_date,
       last(status ORDER BY started_at, run_id) AS latest_status,
       max(completed_at) FILTER (status = 'SUCCESS') AS last_success_at,
       (epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00Z') - epoch_us(last_success_at)) / 1e6 / 3600 AS hours_stale
FROM ingestion_log
GROUP BY entity_type
