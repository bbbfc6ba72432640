-- The effect of removing the deltas loaded before 2026.
WITH marked AS (
    SELECT *, load_type = 'delta' AND _loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00Z' AS culled
    FROM ${history_rows}
)
SELECT entity_type, count(culled) AS rows_before,
       count(*) FILTER (culled) AS rows_culled,
       count(*) FILTER (NOT culled) AS rows_kept,
       count(DISTINCT record_id) - count(DISTINCT record_id) FILTER (NOT culled) AS ids_lost,
       min(_loaded_at) FILTER (NOT culled AND load_type = 'delta') AS oldest_delta_kept
FROM (SELECT unnest(['customers', 'products', 'orders', 'order_items']) AS entity_type)
LEFT JOIN marked USING (entity_type)
GROUP BY ALL
