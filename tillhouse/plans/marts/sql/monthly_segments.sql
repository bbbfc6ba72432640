-- Each customer's scores and segment at each of the last twelve month starts.
WITH dates AS (
    SELECT unnest(generate_series(DATE '2025-05-01', DATE '2026-04-01', INTERVAL 1 MONTH))::DATE AS as_of
), measures AS (
    SELECT as_of, customer_id, max(order_date) AS last_order_at, count(*) AS order_count,
           round(coalesce(sum(total_amount), 0), 2) + 0 AS lifetime_value
    FROM ${counted_orders} JOIN dates ON timezone('UTC', order_date) < as_of
    GROUP BY ALL
), scores AS (
    SELECT *,
           (ntile(5) OVER (PARTITION BY as_of ORDER BY last_order_at, customer_id))::INT AS rfm_recency_score,
           (ntile(5) OVER (PARTITION BY as_of ORDER BY order_count, customer_id))::INT AS rfm_frequency_score,
           (ntile(5) OVER (PARTITION BY as_of ORDER BY lifetime_value, customer_id))::INT AS rfm_monetary_score
    FROM measures
)
SELECT *, if(rfm_frequency_score + rfm_monetary_score >= 6,
             if(rfm_recency_score >= 3, 'champion', 'at_risk'),
             if(rfm_recency_score >= 3, 'promising', 'dormant')) AS rfm_segment
FROM scores
