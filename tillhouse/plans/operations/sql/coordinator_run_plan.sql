-- Passed files that no run has loaded, per storefront and entity.
WITH runs AS (SELECT DISTINCT run_id, validation_id, status FROM ingestion_log), pending AS (
    SELECT bucket_name, entity_type, count(DISTINCT validation_id) AS pending_files,
           count(*) FILTER (status = 'FAILED') AS failed_runs, min(validation_timestamp) AS oldest_pending_at,
           if(count(*) FILTER (load_type = 'full') > 0, 'full', 'delta') AS scope
    FROM (SELECT DISTINCT * FROM validation_log)
    ANTI JOIN (SELECT validation_id FROM runs WHERE status IN ('SUCCESS', 'PARTIAL')) USING (validation_id)
    LEFT JOIN runs USING (validation_id)
    WHERE validation_status = 'PASS' AND entity_type IS NOT NULL
    GROUP BY bucket_name, entity_type
)
SELECT *, (row_number() OVER (
           PARTITION BY bucket_name
           ORDER BY list_position(['customers', 'products', 'orders', 'order_items'], entity_type) NULLS LAST,
                    entity_type
       ))::INT AS run_order
FROM pending
