-- How many rows each assertion checks, and how many fail.
WITH verdicts (assertion_name, entity_type, total_row_count, failed_row_count) AS (
    SELECT 'assert_no_null_customer_ids', 'customers', count(*), count(*) - count(customer_id)
    FROM customer_history
    UNION ALL
    SELECT 'assert_no_null_order_ids', 'orders', count(*), count(*) - count(order_id) FROM order_history
    UNION ALL
    SELECT 'assert_no_null_order_item_ids', 'order_items', count(*), count(*) - count(order_item_id)
    FROM order_item_history
    UNION ALL
    SELECT 'assert_order_amounts_positive', 'orders', count(*),
           count(*) FILTER (order_status = 'completed' AND coalesce(total_amount, 0) <= 0)
    FROM order_history
    UNION ALL
    SELECT 'assert_order_item_quantities_positive', 'order_items', count(*),
           count(*) FILTER (coalesce(quantity, 0) <= 0)
    FROM order_item_history
    UNION ALL
    SELECT 'assert_product_price_non_negative', 'products', count(*),
           count(*) FILTER (coalesce(unit_price, -1) < 0)
    FROM product_history
    UNION ALL
    SELECT 'assert_referential_integrity_orders', 'orders', count(*), count(*) - count(known)
    FROM order_history
    LEFT JOIN (SELECT DISTINCT customer_id AS known FROM customer_history) ON customer_id = known
    UNION ALL
    SELECT 'assert_referential_integrity_order_items', 'order_items', count(*), count(*) - count(known)
    FROM order_item_history
    LEFT JOIN (SELECT DISTINCT order_id AS known FROM order_history) ON order_id = known
    UNION ALL
    SELECT 'assert_referential_integrity_products', 'order_items', count(*), count(*) - count(known)
    FROM order_item_history
    LEFT JOIN (SELECT DISTINCT product_id AS known FROM product_history) ON product_id = known
    UNION ALL
    SELECT 'assert_no_duplicate_order_items', 'order_items', count(*), count(*) FILTER (in_load > 1)
    FROM (
        SELECT count(order_item_id) OVER (PARTITION BY order_item_id, _source_file, _loaded_at) AS in_load
        FROM order_item_history
    )
)
SELECT *, failed_row_count = 0 AS passed FROM verdicts
