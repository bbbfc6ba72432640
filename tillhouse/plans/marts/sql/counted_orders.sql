-- The current orders of known customers before the reporting day.
SELECT customer_id, order_date, total_amount,
       date_trunc('month', timezone('UTC', order_date))::DATE AS order_month
FROM ${current_orders}
WHERE customer_id IS NOT NULL AND order_date < TIMESTAMPTZ '2026-04-01 00:00:00Z'
