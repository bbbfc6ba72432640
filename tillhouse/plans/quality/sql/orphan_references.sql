-- Parents that were missing, or late, when rows that name them were loaded.
WITH children (relation, entity_type, parent_id, _loaded_at) AS (
    SELECT 'orders_to_customers', 'customers', customer_id, _loaded_at FROM order_history
    UNION ALL SELECT 'items_to_orders', 'orders', order_id, _loaded_at FROM order_item_history
    UNION ALL SELECT 'items_to_products', 'products', product_id, _loaded_at FROM order_item_history
), parents AS (
    SELECT entity_type, record_id AS parent_id, min(_loaded_at) AS parent_first_loaded_at
    FROM ${history_rows} GROUP BY ALL
)
SELECT relation, parent_id, if(parent_first_loaded_at IS NULL, 'missing', 'late') AS status,
       count(*) AS orphan_rows, min(_loaded_at) AS first_orphan_at, parent_first_loaded_at
FROM children LEFT JOIN parents USING (entity_type, parent_id)
WHERE parent_first_loaded_at IS NULL OR parent_first_loaded_at > _loaded_at
GROUP BY ALL
