-- Revenue by the tier then and the tier now.
SELECT lines.customer_tier AS tier_at_order, latest.customer_tier AS tier_now,
       round(coalesce(sum(line_revenue), 0), 2) AS total_revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT lines.customer_id) AS customer_count
FROM ${order_lines} lines
LEFT JOIN ${customer_versions} latest ON latest.customer_id = lines.customer_id AND is_current
WHERE order_date IS NOT NULL
GROUP BY ALL
