-- The prompt for each segmented customer.
SELECT customer_id, rfm_segment, customer_tier AS loyalty_tier,
       'You are a retail analyst. In 2 sentences, summarise this customer: Segment: ' || rfm_segment
           || ', LTV: $' || lifetime_value::DECIMAL(38, 2) || ', Loyalty tier: ' || customer_tier AS prompt
FROM ${mart_customer_segments} LEFT JOIN ${current_customers} USING (customer_id)
