-- Where each validated file belongs, given the successful runs.
SELECT source_file, first_success_at IS NOT NULL AS archived, first_success_at,
       if(archived, regexp_replace(source_file, '/validated/', '/archive/'), source_file) AS final_path
FROM validated_files LEFT JOIN (
    SELECT source_file, min(started_at) AS first_success_at
    FROM ingestion_log WHERE status = 'SUCCESS' GROUP BY ALL
) USING (source_file)
