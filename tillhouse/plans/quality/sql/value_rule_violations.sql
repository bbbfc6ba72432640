-- The source lines that break a rule on ids, amounts, quantities or prices.
WITH broken (assertion_name, _loaded_at, _source_file, _source_row, record_id, bad_value) AS (
    SELECT 'assert_no_null_' || rtrim(entity_type, 's') || '_ids', _loaded_at, _source_file, _source_row,
           record_id, NULL::DOUBLE
    FROM ${history_rows} WHERE record_id IS NULL AND entity_type <> 'products'
    UNION ALL
    SELECT 'assert_order_amounts_positive', _loaded_at, _source_file, _source_row, order_id, total_amount
    FROM order_history WHERE order_status = 'completed' AND coalesce(total_amount, 0) <= 0
    UNION ALL
    SELECT 'assert_order_item_quantities_positive', _loaded_at, _source_file, _source_row, order_item_id, quantity
    FROM order_item_history WHERE coalesce(quantity, 0) <= 0
    UNION ALL
    SELECT 'assert_product_price_non_negative', _loaded_at, _source_file, _source_row, product_id, unit_price
    FROM product_history WHERE coalesce(unit_price, -1) < 0
)
SELECT *, count(*) AS copies FROM broken GROUP BY ALL
