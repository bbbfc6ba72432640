-- Customer versions in source time.
WITH states AS (
    SELECT *, coalesce(_batch_date, _loaded_at) AS valid_from, _delta_type IS NOT DISTINCT FROM 'DELETE' AS deleted
    FROM customer_history WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from ORDER BY _loaded_at DESC, _source_file DESC, _source_row DESC
    ) = 1
), boundaries AS (
    SELECT * FROM states WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY deleted OR lag(deleted, 1, true) OVER in_time
        OR (customer_tier IS DISTINCT FROM lag(customer_tier) OVER in_time)
        OR (country IS DISTINCT FROM lag(country) OVER in_time)
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, customer_tier, country AS region
FROM boundaries
QUALIFY NOT deleted
