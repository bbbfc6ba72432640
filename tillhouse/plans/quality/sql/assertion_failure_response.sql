-- The action for each recorded assertion failure.
WITH traced AS (
    SELECT assertion_id, assertion_name, source_file, failed_row_count <= 100 AS small,
           source_file IS NOT NULL AND row_number() OVER (
               PARTITION BY assertion_name, source_file ORDER BY execution_time, assertion_id
           ) > 1 AS is_repeat
    FROM (SELECT DISTINCT * FROM quality_failures)
    LEFT JOIN (SELECT DISTINCT run_id, source_file FROM ingestion_log) USING (run_id)
)
SELECT assertion_id, assertion_name, source_file, is_repeat,
       CASE WHEN starts_with(assertion_name, 'assert_referential_integrity') AND small AND NOT is_repeat
                THEN 'retry'
            WHEN starts_with(assertion_name, 'assert_no_null') AND NOT small THEN 'quarantine_and_escalate'
            ELSE 'escalate' END AS action
FROM traced
