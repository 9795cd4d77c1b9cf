-- Every order that has an id, with its customer.
-- uses: dim_order, dim_customer
SELECT * FROM dim_order LEFT JOIN dim_customer USING (customer_id) WHERE order_id IS NOT NULL
