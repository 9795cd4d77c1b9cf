-- The lines, payments and reviews that copy another, per order.
-- uses: fact_payment
WITH lines AS (
    SELECT * REPLACE (read_time(shipping_limit_date) AS shipping_limit_date) FROM raw_order_items
), reviews AS (
    SELECT * REPLACE (
        read_time(review_creation_date) AS review_creation_date,
        read_time(review_answer_timestamp) AS review_answer_timestamp
    )
    FROM raw_order_reviews
)
SELECT table_name, order_id, count(*) AS extra_rows,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS extra_amount
FROM (
    SELECT 'raw_order_items' AS table_name, order_id, price AS amount
    FROM (FROM lines EXCEPT ALL SELECT DISTINCT * FROM lines)
    UNION ALL
    SELECT 'raw_order_payments', order_id, payment_value
    FROM (FROM fact_payment EXCEPT ALL SELECT DISTINCT * FROM fact_payment)
    UNION ALL
    SELECT 'raw_order_reviews', order_id, NULL
    FROM (FROM reviews EXCEPT ALL SELECT DISTINCT * FROM reviews)
)
GROUP BY table_name, order_id
