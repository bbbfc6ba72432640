-- The latest 100 rejections and the latest 100 assertion failures.
SELECT 'validation' AS source,
       (row_number() OVER (ORDER BY validation_timestamp DESC, validation_id))::INT AS position,
       validation_timestamp AS failed_at, entity_type, failed_check AS check_name,
       expected_value, actual_value, NULL::BIGINT AS failed_row_count
FROM (SELECT DISTINCT * FROM validation_log WHERE validation_status = 'FAIL')
QUALIFY position <= 100
UNION ALL
SELECT 'assertion', (row_number() OVER (ORDER BY execution_time DESC, assertion_id))::INT AS position,
       execution_time, entity_type, assertion_name, NULL, NULL, failed_row_count
FROM (SELECT DISTINCT * FROM quality_failures)
QUALIFY position <= 100
