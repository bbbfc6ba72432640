-- Changes of tier per month.
SELECT date_trunc('month', timezone('UTC', later.valid_from))::DATE AS month,
       earlier.customer_tier AS from_tier, later.customer_tier AS to_tier,
       count(*) AS moves, count(DISTINCT later.customer_id) AS customers
FROM ${customer_versions} earlier
JOIN ${customer_versions} later ON later.customer_id = earlier.customer_id AND later.valid_from = earlier.valid_to
WHERE earlier.customer_tier IS DISTINCT FROM later.customer_tier
GROUP BY ALL
