-- What each inbox file's name says about it.
WITH stems AS (
    SELECT file_id, arrived_at,
           translate(replace(filename, '.csv', ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS stem
    FROM inbox_files
), matches AS (
    SELECT *,
           regexp_extract(stem, '^(customers|products|orders|order_items)_([0-9]{8})$',
                          ['entity', 'day']) AS whole,
           regexp_extract(stem, '^batch_([0-9]+)_(customers|products|orders|order_items)_delta$',
                          ['batch', 'entity']) AS delta
    FROM stems
), recognised AS (
    SELECT file_id, whole.entity AS entity_type, 'full' AS load_type, NULL AS batch_id,
           try_strptime(whole.day, '%Y%m%d')::DATE AS file_date
    FROM matches
    WHERE year(file_date) >= 1
    UNION ALL
    SELECT file_id, delta.entity, 'delta',
           'batch_' || repeat('0', 3 - length(delta.batch)) || delta.batch,
           timezone('UTC', arrived_at)::DATE
    FROM matches
    WHERE delta.batch <> ''
)
SELECT file_id, entity_type, load_type, batch_id, file_date,
       nullif(concat_ws('_', entity_type, load_type, batch_id, file_date), '') || '.csv' AS validated_filename
FROM stems LEFT JOIN recognised USING (file_id)
