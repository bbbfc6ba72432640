-- Each order item's last row, unless it deletes the item.
SELECT order_item_id, order_id, product_id, quantity, quantity * unit_price_at_purchase AS line_revenue
FROM order_item_history
WHERE order_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_item_id ORDER BY _loaded_at DESC, _source_file DESC, _source_row DESC
) = 1 AND _delta_type IS DISTINCT FROM 'DELETE'
