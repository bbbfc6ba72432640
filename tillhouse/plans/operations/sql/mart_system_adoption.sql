-- Every run with its failed assertions.
SELECT run_id, timezone('UTC', started_at)::DATE AS run_date, job_name, runs.entity_type, rows_processed,
       duration_seconds, bytes_processed AS bytes_billed, status,
       count(assertion_id) AS assertion_failures, coalesce(sum(failed_row_count), 0)::BIGINT AS failed_rows
FROM (SELECT DISTINCT * FROM ingestion_log) runs
LEFT JOIN (SELECT DISTINCT * FROM quality_failures) USING (run_id)
GROUP BY ALL
