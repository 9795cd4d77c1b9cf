-- The first row of each customer account.
SELECT customer_id, customer_unique_id,
       read_whole(customer_zip_code_prefix) AS customer_zip_code_prefix,
       customer_city, customer_state
FROM raw_customers
WHERE file_row IN (SELECT min(file_row) FROM raw_customers GROUP BY customer_id)
