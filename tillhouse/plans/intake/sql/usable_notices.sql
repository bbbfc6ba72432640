-- The messages that announce a new file in an inbox.
WITH notices AS (
    SELECT DISTINCT message_id, publish_time, TRY_CAST(payload AS JSON) AS notice FROM upload_events
)
SELECT message_id, publish_time,
       notice ->> 'bucket' AS bucket_name,
       substr(notice ->> 'name', 7) AS filename,
       CASE WHEN regexp_full_match(notice ->> 'size', ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(notice ->> 'size' AS BIGINT) END AS size_bytes,
       TRY_CAST(notice ->> 'timeCreated' AS TIMESTAMPTZ) AS arrived_at
FROM notices
WHERE (notice ->> 'eventType') = 'OBJECT_FINALIZE'
  AND (notice ->> 'bucket') IS NOT NULL
  AND starts_with(notice ->> 'name', 'inbox/')
