-- The exact counts that the key profile estimates.
WITH loads AS (
    SELECT entity_type, record_id, date_trunc('month', timezone('UTC', _loaded_at))::DATE AS loaded
    FROM ${history_rows}
)
SELECT entity_type, load_month, count(*) FILTER (loaded = load_month) AS row_count,
       count(DISTINCT record_id) FILTER (loaded = load_month) AS keys,
       count(DISTINCT record_id) FILTER (loaded <= load_month) AS keys_to_date
FROM (SELECT DISTINCT entity_type, loaded AS load_month FROM loads) JOIN loads USING (entity_type)
GROUP BY ALL
