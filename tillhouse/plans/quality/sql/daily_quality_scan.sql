-- Nulls of every base column, and the uniqueness of the keys.
WITH cells AS (
    SELECT 'customers' AS entity_type, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_history)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM product_history)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_history)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_item_history)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), measured AS (
    SELECT entity_type, column_name, count(*) AS total, count(cell) AS filled, count(DISTINCT cell) AS kinds
    FROM cells GROUP BY ALL
)
SELECT entity_type, column_name, coalesce(total, 0) AS row_count,
       coalesce(total - filled, 0) AS null_count,
       100.0::DOUBLE * (total - filled) / total AS null_percent,
       NOT is_nullable AND null_count > 0 AS violates_contract,
       if(ordinal = 1, coalesce(kinds, 0), NULL) AS distinct_keys,
       if(ordinal = 1, coalesce(filled - kinds, 0), NULL) AS repeated_key_rows
FROM column_contracts LEFT JOIN measured USING (entity_type, column_name)
WHERE contract_version = 1 AND NOT is_delta
