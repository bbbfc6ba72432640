-- Daily means over the validation batches of the last 30 days.
SELECT timezone('UTC', batch_timestamp)::DATE AS processing_date, count(*) AS batch_count,
       avg(throughput_files_per_second) AS avg_throughput, avg(success_rate_percent) AS avg_success_rate,
       sum(total_files)::BIGINT AS total_files_processed
FROM ${batch_processing_log}
WHERE batch_timestamp >= TIMESTAMPTZ '2026-03-02 00:00:00Z'
GROUP BY ALL
