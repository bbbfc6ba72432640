-- Each region's weekly revenue against the week before.
WITH weeks AS (
    SELECT date_trunc('week', order_date)::DATE AS monday, region, round(sum(total_revenue), 2) AS total
    FROM ${mart_revenue} GROUP BY ALL
), paired AS (
    SELECT coalesce(later.monday, earlier.monday + 7) AS week_start,
           coalesce(later.region, earlier.region) AS region,
           coalesce(later.total, 0) AS revenue, coalesce(earlier.total, 0) AS prior_revenue,
           round(revenue - prior_revenue, 2) AS revenue_change
    FROM weeks later
    FULL JOIN weeks earlier ON later.monday = earlier.monday + 7 AND later.region IS NOT DISTINCT FROM earlier.region
)
SELECT *, 100 * revenue_change / nullif(prior_revenue, 0) AS change_pct,
       (row_number() OVER (
           PARTITION BY week_start ORDER BY abs(revenue_change) DESC, region NULLS LAST
       ))::INT AS change_rank
FROM paired
