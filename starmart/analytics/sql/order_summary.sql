-- One row per order with the figures of its lines, payments and reviews.
-- uses: customer_orders, fact_payment
SELECT order_id, order_status, order_purchase_timestamp, customer_unique_id, customer_state,
       coalesce(line_count, 0) AS line_count, coalesce(seller_count, 0) AS seller_count,
       coalesce(revenue, 0) AS revenue, coalesce(freight, 0) AS freight,
       coalesce(payment_count, 0) AS payment_count, coalesce(paid, 0) AS paid,
       coalesce(review_count, 0) AS review_count, avg_score
FROM customer_orders
LEFT JOIN (
    SELECT order_id, count(*) AS line_count, count(DISTINCT seller_id) AS seller_count,
           money_sum(price) AS revenue, money_sum(freight_value) AS freight
    FROM raw_order_items GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS payment_count, money_sum(payment_value) AS paid
    FROM fact_payment GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS review_count, avg(review_score) AS avg_score
    FROM raw_order_reviews GROUP BY order_id
) USING (order_id)
