-- Referral trees, walked down from their roots. Whoever is not reached is caught in a loop.
WITH RECURSIVE customers AS (
    SELECT customer_id, referral_source_id FROM ${current_customers}
), reached AS (
    SELECT customer_id, if(referral_source_id IS NULL, 'rooted', 'broken') AS kind,
           customer_id AS root_customer_id, 0 AS depth
    FROM customers
    WHERE referral_source_id IS NULL OR referral_source_id NOT IN (SELECT customer_id FROM customers)
    UNION ALL
    SELECT customers.customer_id, kind, root_customer_id, depth + 1
    FROM reached JOIN customers ON referral_source_id = reached.customer_id
)
SELECT customer_id, coalesce(kind, 'loop') AS status, root_customer_id, depth,
       nullif(count(kind) OVER (PARTITION BY root_customer_id), 0) AS network_size
FROM customers LEFT JOIN reached USING (customer_id)
