-- Revenue and orders by day, week and month.
SELECT grain, date_trunc(grain, timezone('UTC', order_date))::DATE AS period_start,
       round(coalesce(sum(line_revenue), 0), 2) AS total_revenue, count(DISTINCT order_id) AS order_count,
       total_revenue / order_count AS avg_order_value
FROM (
    SELECT *, unnest(['day', 'week', 'month']) AS grain
    FROM ${current_order_items} JOIN ${current_orders} USING (order_id)
)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
