-- What each partition of the validated area holds.
SELECT regexp_extract(source_file, '/load_type=([^/]*)/', 1) AS load_type,
       regexp_extract(source_file, '/entity_type=([^/]*)/', 1) AS entity_type,
       regexp_extract(source_file, '/date=([^/]*)/', 1)::DATE AS partition_date,
       count(*) AS file_count,
       count(DISTINCT split_part(source_file, '/', 1)) AS bucket_count,
       sum(strlen(content))::BIGINT AS total_bytes,
       max(strlen(content)) AS largest_file_bytes,
       sum(len(string_split(regexp_replace(content, '\n$', ''), chr(10))) - 1)::BIGINT AS data_lines
FROM validated_files
GROUP BY ALL
