-- The customer dimension without its surrogate key and age band.
WITH states AS (
    SELECT *, _delta_type IS NOT DISTINCT FROM 'DELETE' AS deleted
    FROM customer_history WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, _loaded_at ORDER BY _source_file DESC, _source_row DESC
    ) = 1
), marked AS (
    SELECT *, deleted OR lag(deleted, 1, true) OVER arrival
              OR (customer_tier IS DISTINCT FROM lag(customer_tier) OVER arrival)
              OR (country IS DISTINCT FROM lag(country) OVER arrival) AS starts
    FROM states WINDOW arrival AS (PARTITION BY customer_id ORDER BY _loaded_at)
), spans AS (
    SELECT customer_id, span, deleted, customer_tier, country, min(_loaded_at) AS valid_from,
           last(registration_date ORDER BY _loaded_at) AS registered
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY _loaded_at) AS span FROM marked)
    GROUP BY ALL
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY span) AS valid_to,
       valid_to IS NULL AS is_current, customer_tier, country AS region,
       (DATE '2026-04-01' - timezone('UTC', registered)::DATE)::INT AS days_since_signup
FROM spans
QUALIFY NOT deleted
