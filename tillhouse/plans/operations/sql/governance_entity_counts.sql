-- Verdicts per month and entity, with the most frequent failed check.
WITH checks AS (
    SELECT DISTINCT *, date_trunc('month', timezone('UTC', validation_timestamp))::DATE AS month FROM validation_log
), totals AS (
    SELECT month, entity_type, count(*) AS file_count,
           count(*) FILTER (validation_status = 'PASS') AS pass_count,
           count(*) FILTER (validation_status <> 'PASS') AS fail_count
    FROM checks GROUP BY ALL
), causes AS (
    SELECT month, entity_type, failed_check, count(*) AS frequency
    FROM checks WHERE validation_status <> 'PASS' AND failed_check IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY month, entity_type ORDER BY count(*) DESC, failed_check) = 1
)
SELECT totals.*, failed_check AS top_failed_check, coalesce(frequency, 0) AS top_failed_count
FROM totals
LEFT JOIN causes ON causes.month = totals.month AND causes.entity_type IS NOT DISTINCT FROM totals.entity_type
