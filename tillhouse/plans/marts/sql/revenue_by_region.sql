-- All revenue by the region at the time of the order.
SELECT *, 100 * total_revenue / nullif(round(sum(total_revenue) OVER (), 2), 0) AS revenue_share_percent,
       (rank() OVER (ORDER BY total_revenue DESC))::INT AS revenue_rank
FROM (
    SELECT region, round(coalesce(sum(line_revenue), 0), 2) AS total_revenue,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
    FROM ${order_lines} WHERE order_date IS NOT NULL GROUP BY ALL
)
