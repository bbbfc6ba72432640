-- Each order's last row, unless it deletes the order.
SELECT * EXCLUDE (_delta_type, _batch_id, _batch_date, load_type, _source_file, _source_row)
FROM order_history
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY _loaded_at DESC, _source_file DESC, _source_row DESC
) = 1 AND _delta_type IS DISTINCT FROM 'DELETE'
