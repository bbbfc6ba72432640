-- Cohort, activity and lifetime value per customer.
SELECT customer_id, min(order_month) AS cohort_month,
       date_diff('month', min(order_month), DATE '2026-04-01')::INT AS months_since_first_order,
       max(order_date) AS last_order_at,
       max(order_date) >= TIMESTAMPTZ '2026-03-02 00:00:00Z' AS is_active_30d,
       max(order_date) >= TIMESTAMPTZ '2026-01-01 00:00:00Z' AS is_active_90d,
       round(coalesce(sum(total_amount), 0), 2) + 0 AS lifetime_value
FROM ${counted_orders}
GROUP BY customer_id
