-- The lines and revenue that each order and item file supplies to each mart row, and the file's last load.
WITH origins AS (
    SELECT * FROM (
        SELECT 'orders' AS entity_type, order_id AS id, _loaded_at, _source_file, _source_row FROM order_history
        UNION ALL
        SELECT 'order_items', order_item_id, _loaded_at, _source_file, _source_row FROM order_item_history
    )
    QUALIFY row_number() OVER (
        PARTITION BY entity_type, id ORDER BY _loaded_at DESC, _source_file DESC, _source_row DESC
    ) = 1
), lines AS (
    SELECT timezone('UTC', order_date)::DATE AS day, region, product_category, line_revenue,
           unnest(['orders', 'order_items']) AS entity_type, unnest([order_id, order_item_id]) AS id
    FROM ${order_lines} WHERE order_date IS NOT NULL
), supplied AS (
    SELECT day AS order_date, region, product_category, entity_type, _source_file AS source_file,
           count(*) AS line_count, round(coalesce(sum(line_revenue), 0), 2) + 0 AS revenue
    FROM lines JOIN origins USING (entity_type, id) GROUP BY ALL
), last_loads AS (
    SELECT source_file, run_id FROM ingestion_log WHERE status IN ('SUCCESS', 'PARTIAL')
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT supplied.*, run_id,
       CASE WHEN run_id IS NULL THEN 'not_logged'
            WHEN run_id IN (SELECT run_id FROM quality_failures) THEN 'quality_failed' ELSE 'trusted' END AS standing
FROM supplied LEFT JOIN last_loads USING (source_file)
