-- The streamed mart ends with the totals of the whole history.
SELECT * EXCLUDE (revenue_wow_pct) FROM ${mart_revenue}
