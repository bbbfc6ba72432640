-- One alert per rejection.
SELECT DISTINCT validation_id, validation_timestamp AS failed_at, filename, entity_type, failed_check,
       expected_value, actual_value,
       bucket_name || '/quarantine/' || if(entity_type IS NULL, 'inbox_unrecognised/', '') || filename
           AS quarantine_path
FROM validation_log
WHERE validation_status = 'FAIL'
