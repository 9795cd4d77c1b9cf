-- The fifteen customer states with the most orders.
-- uses: dim_order, dim_customer
SELECT customer_state, count(DISTINCT order_id) AS order_count
FROM dim_order JOIN dim_customer USING (customer_id)
WHERE customer_state IS NOT NULL
GROUP BY customer_state
ORDER BY order_count DESC, customer_state
LIMIT 15
