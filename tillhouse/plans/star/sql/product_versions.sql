-- The product dimension without its surrogate key and stock labels.
WITH states AS (
    SELECT *, _delta_type IS NOT DISTINCT FROM 'DELETE' AS deleted
    FROM product_history WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, _loaded_at ORDER BY _source_file DESC, _source_row DESC
    ) = 1
), marked AS (
    SELECT *, deleted OR lag(deleted, 1, true) OVER arrival
              OR (category IS DISTINCT FROM lag(category) OVER arrival)
              OR (unit_price IS DISTINCT FROM lag(unit_price) OVER arrival) AS starts
    FROM states WINDOW arrival AS (PARTITION BY product_id ORDER BY _loaded_at)
), spans AS (
    SELECT product_id, span, deleted, category, unit_price, min(_loaded_at) AS valid_from,
           last(product_name ORDER BY _loaded_at) AS product_name,
           last(stock_quantity ORDER BY _loaded_at) AS stock_quantity
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY product_id ORDER BY _loaded_at) AS span FROM marked)
    GROUP BY ALL
)
SELECT product_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY span) AS valid_to,
       valid_to IS NULL AS is_current, category, unit_price, product_name, stock_quantity
FROM spans
QUALIFY NOT deleted
