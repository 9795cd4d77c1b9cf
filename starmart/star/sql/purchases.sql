-- The orders that have a person and a purchase time.
-- uses: customer_orders
SELECT order_id, customer_unique_id, customer_state, order_purchase_timestamp AS bought
FROM customer_orders
WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
