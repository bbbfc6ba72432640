-- The share of each cohort that ordered in each later month.
WITH activity AS (
    SELECT DISTINCT customer_id, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, order_month) AS month_offset
    FROM ${counted_orders}
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2026-03-01')))::INT AS month_offset
    FROM activity GROUP BY cohort_month
)
SELECT cohort_month, month_offset, cohort_size, count(customer_id) AS active_customers,
       100.0::DOUBLE * count(customer_id) / cohort_size AS retention_percent
FROM grid LEFT JOIN activity USING (cohort_month, month_offset)
GROUP BY 1, 2, 3
