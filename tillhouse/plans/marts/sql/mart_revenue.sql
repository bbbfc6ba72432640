-- Revenue by day, region and category, against the same day a week before.
WITH days AS (
    SELECT timezone('UTC', order_date)::DATE AS order_date, region, product_category,
           round(coalesce(sum(line_revenue), 0), 2) + 0 AS total_revenue, count(DISTINCT order_id) AS order_count
    FROM ${order_lines} lines WHERE lines.order_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT today.*, today.total_revenue / today.order_count AS avg_order_value,
       100 * (today.total_revenue - earlier.total_revenue) / nullif(earlier.total_revenue, 0) AS revenue_wow_pct
FROM days today
LEFT JOIN days earlier ON earlier.order_date = today.order_date - 7
    AND earlier.region IS NOT DISTINCT FROM today.region
    AND earlier.product_category IS NOT DISTINCT FROM today.product_category
