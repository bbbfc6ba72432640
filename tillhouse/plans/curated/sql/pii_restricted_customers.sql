-- The customer history without its personal columns.
SELECT * EXCLUDE (email, first_name, last_name) FROM customer_history
