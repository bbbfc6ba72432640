-- The tries of each task by outcome.
SELECT task_id, count(*) AS total_files,
       count(*) FILTER (success) AS successful_routes,
       count(*) FILTER (NOT success) AS failed_routes,
       count(*) FILTER (success AND routing_type = 'passed') AS passed_files,
       count(*) FILTER (success AND routing_type = 'failed') AS failed_files,
       count(*) FILTER (routing_type = 'error') AS error_files,
       avg(duration_ms) AS avg_duration_ms,
       count(DISTINCT validation_id) - count(DISTINCT validation_id) FILTER (success) AS unrouted_files
FROM (SELECT DISTINCT * FROM routing_log)
GROUP BY ALL
