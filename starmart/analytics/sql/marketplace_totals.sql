-- The headline figures in one row.
-- uses: customer_orders, fact_payment
SELECT (SELECT count(*) FROM customer_orders) AS order_count,
       (SELECT count(DISTINCT customer_unique_id) FROM customer_orders) AS person_count,
       count(*) AS line_count, count(DISTINCT seller_id) AS seller_count,
       money_sum(price) AS revenue, money_sum(freight_value) AS freight,
       (SELECT money_sum(payment_value) FROM fact_payment) AS paid,
       max(price) AS max_price,
       (SELECT max(payment_value) FROM fact_payment) AS max_payment
FROM raw_order_items
