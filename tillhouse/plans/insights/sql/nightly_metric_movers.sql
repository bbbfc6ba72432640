-- The five series that changed most on each day.
WITH mart AS ${mart_revenue}, terms (metric, dimension, day, term) AS (
    SELECT 'revenue_by_region', region, order_date, total_revenue FROM mart
    UNION ALL
    SELECT 'revenue_by_category', product_category, order_date, total_revenue FROM mart
    UNION ALL
    SELECT 'run_seconds_by_entity', entity_type, timezone('UTC', started_at)::DATE, duration_seconds
    FROM (SELECT DISTINCT * FROM ingestion_log)
    UNION ALL
    SELECT 'assertion_failures_by_entity', entity_type, timezone('UTC', execution_time)::DATE, 1
    FROM (SELECT DISTINCT * FROM quality_failures)
), series AS (
    SELECT metric, dimension, day, round(sum(term), 2) AS value FROM terms WHERE dimension IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT earlier.day + 1 AS insight_date, earlier.metric, earlier.dimension, earlier.value AS prior_value,
           coalesce(later.value, 0) AS current_value, 100 * (current_value - prior_value) / prior_value AS change_pct
    FROM series earlier
    LEFT JOIN series later
        ON later.metric = earlier.metric AND later.dimension = earlier.dimension AND later.day = earlier.day + 1
    WHERE earlier.value > 0 AND earlier.day < DATE '2026-03-31'
)
SELECT insight_date,
       (row_number() OVER (
           PARTITION BY insight_date ORDER BY round(abs(change_pct), 4) DESC, metric, dimension
       ))::INT AS mover_rank,
       metric, dimension, prior_value, current_value, change_pct
FROM changes
QUALIFY mover_rank <= 5
