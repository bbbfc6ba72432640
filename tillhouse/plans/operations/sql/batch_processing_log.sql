-- One summary per validation batch.
WITH batches AS (
    SELECT task_id, max(validation_timestamp) AS batch_timestamp, count(*) AS total_files,
           count(*) FILTER (validation_status = 'PASS') AS successful_files,
           min(epoch_us(validation_timestamp) - 1000 * coalesce(processing_time_ms, 0)) AS first_start,
           list_sort(list_distinct(list(entity_type))) AS entity_types_processed
    FROM (SELECT DISTINCT * FROM validation_log) GROUP BY ALL
)
SELECT task_id, batch_timestamp, total_files, successful_files, total_files - successful_files AS failed_files,
       100.0::DOUBLE * successful_files / total_files AS success_rate_percent,
       floor((epoch_us(batch_timestamp) - first_start) / 1000)::BIGINT AS processing_time_ms,
       if(processing_time_ms > 0, total_files * 1000 / processing_time_ms, 0) AS throughput_files_per_second,
       entity_types_processed
FROM batches
