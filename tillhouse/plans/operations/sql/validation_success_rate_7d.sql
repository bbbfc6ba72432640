-- The entities by their share of passed files in the last seven days.
SELECT *, (row_number() OVER (ORDER BY success_rate_percent DESC, entity_type NULLS LAST))::INT AS position
FROM (
    SELECT entity_type, count(*) AS total_validations,
           count(*) FILTER (validation_status = 'PASS') AS successful_validations,
           100.0::DOUBLE * successful_validations / total_validations AS success_rate_percent
    FROM (SELECT DISTINCT * FROM validation_log)
    WHERE validation_timestamp >= TIMESTAMPTZ '2026-03-25 00:00:00Z'
    GROUP BY entity_type
)
