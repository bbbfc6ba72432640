-- The ids and load columns of all four history tables.
SELECT entity_type, record_id, _delta_type, _batch_date, load_type, _loaded_at, _source_file, _source_row
FROM (
    SELECT 'customers' AS entity_type, customer_id AS record_id, * FROM customer_history
    UNION ALL BY NAME SELECT 'products' AS entity_type, product_id AS record_id, * FROM product_history
    UNION ALL BY NAME SELECT 'orders' AS entity_type, order_id AS record_id, * FROM order_history
    UNION ALL BY NAME SELECT 'order_items' AS entity_type, order_item_id AS record_id, * FROM order_item_history
)
