-- Runs and rows per day and entity.
SELECT *, (sum(rows_processed) OVER (
           PARTITION BY entity_type ORDER BY run_date RANGE INTERVAL 6 DAYS PRECEDING
       ))::BIGINT AS rows_processed_7d
FROM (
    SELECT timezone('UTC', started_at)::DATE AS run_date, entity_type, count(*) AS total_runs,
           count(*) FILTER (status = 'SUCCESS') AS success_runs,
           count(*) FILTER (status = 'FAILED') AS failed_runs,
           count(*) FILTER (status = 'PARTIAL') AS partial_runs,
           sum(rows_processed)::BIGINT AS rows_processed
    FROM (SELECT DISTINCT * FROM ingestion_log) GROUP BY ALL
)
