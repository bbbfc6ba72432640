-- Every day from the first to the last order date.
SELECT strftime(calendar_date, '%Y%m%d')::INT AS date_id, calendar_date,
       (dayofweek(calendar_date) + 1)::INT AS day_of_week, week(calendar_date)::INT AS week_number,
       month(calendar_date)::INT AS month, quarter(calendar_date)::INT AS quarter,
       year(calendar_date)::INT AS year, isodow(calendar_date) >= 6 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (SELECT timezone('UTC', order_date)::DATE AS day FROM order_history)
)
