-- Each checked file with its runs and their failures.
SELECT validation_id, bucket_name, filename, count(DISTINCT run_id) AS run_count,
       list_sort(list_distinct(list(assertion_name))) AS failed_assertions,
       CASE WHEN validation_status <> 'PASS' THEN 'rejected'
            WHEN count(*) FILTER (status IN ('SUCCESS', 'PARTIAL')) = 0 THEN 'not_loaded'
            WHEN count(assertion_name) > 0 THEN 'quality_failed'
            ELSE 'trusted' END AS outcome,
       max(greatest(validation_timestamp, started_at, completed_at, execution_time)) AS last_event_at
FROM validation_log
LEFT JOIN ingestion_log USING (validation_id)
LEFT JOIN quality_failures USING (run_id)
GROUP BY validation_id, bucket_name, filename, validation_status
