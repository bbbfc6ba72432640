-- The fact, with the start of each version in place of its surrogate key, and without the value band.
WITH customers AS (
    SELECT *, valid_from = min(valid_from) OVER (PARTITION BY customer_id) AS is_first FROM ${customer_versions}
), products AS (
    SELECT *, valid_from = min(valid_from) OVER (PARTITION BY product_id) AS is_first FROM ${product_versions}
)
SELECT order_item_id, order_id, o.customer_id, i.product_id, order_date, order_status,
       strftime(timezone('UTC', order_date), '%Y%m%d')::INT AS date_id,
       c.valid_from AS customer_from, p.valid_from AS product_from,
       customer_tier, region, category AS product_category, quantity, line_revenue
FROM ${current_order_items} i
JOIN ${current_orders} o USING (order_id)
LEFT JOIN customers c ON c.customer_id = o.customer_id
    AND order_date >= if(c.is_first, '-infinity', c.valid_from) AND order_date < coalesce(c.valid_to, 'infinity')
LEFT JOIN products p ON p.product_id = i.product_id
    AND order_date >= if(p.is_first, '-infinity', p.valid_from) AND order_date < coalesce(p.valid_to, 'infinity')
