-- Current orders numbered by date and id, overall and per customer.
SELECT order_id, row_number() OVER (ORDER BY order_date NULLS LAST, order_id) AS sequence_id, customer_id,
       if(customer_id IS NULL, NULL,
          row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
       ) AS customer_order_no,
       if(customer_id IS NULL, NULL,
          date_trunc('month', timezone('UTC', min(order_date) OVER (PARTITION BY customer_id)))::DATE
       ) AS first_order_month
FROM ${current_orders}
