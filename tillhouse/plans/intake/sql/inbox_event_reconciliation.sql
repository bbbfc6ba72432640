-- Announced against stored files, per bucket and name.
WITH announced AS (
    SELECT bucket_name, filename, count(*) AS notices,
           last(size_bytes ORDER BY publish_time, message_id) AS announced_bytes
    FROM ${usable_notices} GROUP BY ALL
), stored AS (
    SELECT bucket_name, filename, count(*) AS files,
           last(size_bytes ORDER BY arrived_at, file_id) AS stored_bytes
    FROM inbox_files GROUP BY ALL
)
SELECT bucket_name, filename, coalesce(notices, 0) AS notice_count, coalesce(files, 0) AS file_count,
       announced_bytes, stored_bytes,
       CASE WHEN file_count = 0 THEN 'missing_file'
            WHEN notice_count = 0 THEN 'unannounced'
            WHEN announced_bytes <> stored_bytes THEN 'size_mismatch'
            ELSE 'matched' END AS status
FROM announced FULL JOIN stored USING (bucket_name, filename)
