-- The customer versions that were opened or closed in 2026.
SELECT * EXCLUDE (days_since_signup),
       if(valid_from >= TIMESTAMPTZ '2026-01-01 00:00:00Z', 'inserted', 'closed') AS change
FROM ${customer_versions}
WHERE coalesce(valid_to, valid_from) >= TIMESTAMPTZ '2026-01-01 00:00:00Z'
