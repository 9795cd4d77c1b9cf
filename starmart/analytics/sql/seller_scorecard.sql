-- Each seller's orders, revenue, punctuality and mean score.
-- uses: dim_order, order_lateness
WITH sold AS (SELECT DISTINCT seller_id, order_id FROM raw_order_items)
SELECT *
FROM (
    SELECT seller_id, count(DISTINCT order_id) AS order_count, money_sum(price) AS revenue,
           100 * avg(CAST(order_delivered_carrier_date > read_time(shipping_limit_date) AS INTEGER))
               AS late_handover_pct
    FROM raw_order_items LEFT JOIN dim_order USING (order_id)
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
)
LEFT JOIN (
    SELECT seller_id, 100 * avg(CAST(days_late >= 1 AS INTEGER)) AS late_delivery_pct
    FROM sold JOIN order_lateness USING (order_id) GROUP BY seller_id
) USING (seller_id)
LEFT JOIN (
    SELECT seller_id, avg(review_score) AS avg_score
    FROM sold JOIN raw_order_reviews USING (order_id) GROUP BY seller_id
) USING (seller_id)
