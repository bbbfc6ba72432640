-- Products and sales per tag.
WITH products AS (
    SELECT product_id, translate(tags, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tags
    FROM product_history WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY _loaded_at DESC, _source_file DESC, _source_row DESC
    ) = 1 AND _delta_type IS DISTINCT FROM 'DELETE'
), tagged AS (
    SELECT DISTINCT product_id, trim(unnest(string_split(tags, '|')), ' ') AS tag FROM products
), sold AS (
    SELECT * FROM ${current_order_items} SEMI JOIN ${current_orders} USING (order_id)
)
SELECT tag, count(DISTINCT product_id) AS product_count, count(order_item_id) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, round(coalesce(sum(line_revenue), 0), 2) AS revenue
FROM tagged LEFT JOIN sold USING (product_id)
WHERE tag <> ''
GROUP BY ALL
