-- The earliest order of each account.
-- uses: dim_order
SELECT customer_id, order_id, order_status, order_purchase_timestamp
FROM dim_order
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY order_purchase_timestamp NULLS LAST, order_id NULLS LAST
) = 1
