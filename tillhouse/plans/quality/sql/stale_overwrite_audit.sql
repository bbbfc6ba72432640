-- Ids whose last arrival is not their newest row in source time.
WITH ranked AS (
    SELECT *,
           row_number() OVER (record ORDER BY _loaded_at DESC, _source_file DESC, _source_row DESC) AS by_arrival,
           row_number() OVER (
               record ORDER BY source_time DESC, _loaded_at DESC, _source_file DESC, _source_row DESC
           ) AS by_source
    FROM (SELECT *, coalesce(_batch_date, _loaded_at) AS source_time FROM ${history_rows})
    WINDOW record AS (PARTITION BY entity_type, record_id)
)
SELECT entity_type, record_id, winner._source_file AS winner_file, winner.source_time AS winner_time,
       newest._source_file AS newest_file, newest.source_time AS newest_time,
       (newest._delta_type IS NOT DISTINCT FROM 'DELETE')
           AND (winner._delta_type IS DISTINCT FROM 'DELETE') AS undoes_delete
FROM ranked winner JOIN ranked newest USING (entity_type, record_id)
WHERE winner.by_arrival = 1 AND newest.by_source = 1 AND winner.source_time < newest.source_time
