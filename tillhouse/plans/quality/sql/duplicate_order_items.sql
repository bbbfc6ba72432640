-- Order item ids with several rows, and the reason.
SELECT order_item_id, sum(in_load)::BIGINT AS row_count, count(*) AS load_count,
       count(DISTINCT _source_file) AS file_count, max(in_load) AS max_rows_in_one_load,
       CASE WHEN max(in_load) > 1 THEN 'duplicate_in_load'
            WHEN count(*) > count(DISTINCT _source_file) THEN 'replayed_file'
            ELSE 'new_version' END AS cause
FROM (SELECT order_item_id, _source_file, _loaded_at, count(*) AS in_load FROM order_item_history GROUP BY ALL)
WHERE order_item_id IS NOT NULL
GROUP BY order_item_id
HAVING row_count > 1
