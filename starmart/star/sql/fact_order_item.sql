-- Each line once per export row of its order, with the total paid for the order.
-- uses: order_rows, fact_payment
SELECT order_id || '_' || order_item_id AS order_item_id, order_id, customer_id, product_id,
       seller_id,
       CAST(strftime(order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(strftime(order_purchase_timestamp, '%H%M%S') AS INTEGER) AS order_time_key,
       price, freight_value, total_order_value,
       read_time(shipping_limit_date) AS shipping_limit_date
FROM raw_order_items
LEFT JOIN order_rows USING (order_id)
LEFT JOIN (
    SELECT order_id, money_sum(payment_value) AS total_order_value FROM fact_payment GROUP BY 1
) USING (order_id)
