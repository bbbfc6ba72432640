-- The exact counts that the rolling activity estimates.
SELECT as_of, count(*) FILTER (day >= as_of - 30) AS orders_30d,
       count(DISTINCT customer_id) FILTER (day >= as_of - 30) AS active_30d,
       count(DISTINCT customer_id) AS active_90d
FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-04-01', INTERVAL 1 DAY))::DATE AS as_of)
LEFT JOIN (SELECT customer_id, timezone('UTC', order_date)::DATE AS day FROM ${counted_orders})
    ON day >= as_of - 90 AND day < as_of
GROUP BY as_of
