-- How completely the fact resolves, and what never reaches it.
WITH fact AS ${order_lines}, items AS ${current_order_items}, live_orders AS ${current_orders},
checks (check_name, total_rows, failed_rows) AS (
    SELECT 'item_has_order', count(*), count(*) - (SELECT count(*) FROM fact) FROM items
    UNION ALL SELECT 'fact_has_date', count(*), count(*) - count(date_id) FROM fact
    UNION ALL SELECT 'fact_has_customer', count(*), count(*) - count(customer_from) FROM fact
    UNION ALL SELECT 'fact_has_product', count(*), count(*) - count(product_from) FROM fact
    UNION ALL SELECT 'fact_has_revenue', count(*), count(*) - count(line_revenue) FROM fact
    UNION ALL
    SELECT 'order_has_items', count(*), count(*) - (SELECT count(DISTINCT order_id) FROM fact) FROM live_orders
)
SELECT *, 100.0::DOUBLE * (total_rows - failed_rows) / nullif(total_rows, 0) AS score_percent FROM checks
