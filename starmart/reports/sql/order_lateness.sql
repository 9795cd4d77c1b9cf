-- Each delivered order with its whole days late.
-- uses: dim_order
SELECT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       CAST(floor(
           date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400
       ) AS BIGINT) AS days_late,
       CASE WHEN days_late < 1 THEN 'On Time' WHEN days_late < 8 THEN '1–7 days late'
            ELSE '7+ days late' END AS delivery_status
FROM dim_order
WHERE order_status = 'delivered' AND days_late IS NOT NULL
