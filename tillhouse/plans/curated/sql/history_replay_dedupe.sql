-- The first copy of each source line of the order items.
SELECT *, count(*) OVER line AS copies, count(DISTINCT _loaded_at) OVER line AS loads
FROM order_item_history
WINDOW line AS (PARTITION BY _source_file, _source_row)
QUALIFY row_number() OVER (line ORDER BY _loaded_at) = 1
