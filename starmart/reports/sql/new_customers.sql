-- Accounts per month of their first purchase, without the first and last month.
-- uses: first_order_per_customer
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       count(customer_id) AS new_customers
FROM first_order_per_customer
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY month
QUALIFY month > min(month) OVER () AND month < max(month) OVER ()
