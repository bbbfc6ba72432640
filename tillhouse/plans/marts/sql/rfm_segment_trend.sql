-- The size and value of each segment over twelve months.
SELECT as_of, rfm_segment, count(*) AS customers,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY as_of) AS share_percent,
       round(sum(lifetime_value), 2) AS total_value
FROM ${monthly_segments}
GROUP BY as_of, rfm_segment
