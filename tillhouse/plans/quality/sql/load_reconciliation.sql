-- Logged against stored rows, per file.
WITH logged AS (
    SELECT source_file, count(*) AS runs, sum(rows_processed)::BIGINT AS claimed
    FROM (SELECT DISTINCT * FROM ingestion_log)
    WHERE status IN ('SUCCESS', 'PARTIAL') AND source_file IS NOT NULL GROUP BY ALL
), stored AS (
    SELECT _source_file AS source_file, count(DISTINCT _loaded_at) AS loads, count(*) AS found
    FROM ${history_rows} GROUP BY ALL
)
SELECT source_file, coalesce(runs, 0) AS run_count, coalesce(claimed, 0) AS rows_logged,
       coalesce(loads, 0) AS load_count, coalesce(found, 0) AS rows_found,
       CASE WHEN runs IS NULL THEN 'not_logged' WHEN rows_found = rows_logged THEN 'balanced'
            WHEN rows_found > rows_logged THEN 'surplus' ELSE 'shortfall' END AS status
FROM logged FULL JOIN stored USING (source_file)
