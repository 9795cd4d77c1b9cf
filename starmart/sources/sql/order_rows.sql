-- Every row of the order export, with its times read.
SELECT file_row, order_id, customer_id, order_status,
       read_time(order_purchase_timestamp) AS order_purchase_timestamp,
       read_time(order_approved_at) AS order_approved_at,
       read_time(order_delivered_carrier_date) AS order_delivered_carrier_date,
       read_time(order_delivered_customer_date) AS order_delivered_customer_date,
       read_time(order_estimated_delivery_date) AS order_estimated_delivery_date
FROM raw_orders
