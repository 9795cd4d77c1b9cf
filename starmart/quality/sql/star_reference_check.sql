-- Null and dangling keys on each link of the star schema.
-- uses: dim_customer, dim_seller, dim_product, dim_date, dim_time, dim_geolocation, dim_order
-- uses: dim_review, fact_order_item, fact_payment
SELECT 'fact_order_item' AS child_table, 'order_id' AS child_column, count(*) AS row_count,
       count(*) - count(k) AS null_rows, count(k) - count(p) AS orphan_rows,
       count(DISTINCT k) - count(DISTINCT p) AS orphan_keys
FROM (SELECT order_id AS k FROM fact_order_item)
LEFT JOIN (SELECT order_id AS p FROM dim_order) ON k = p
UNION ALL
SELECT 'fact_order_item', 'customer_id',
       count(*), count(*) - count(k), count(k) - count(p), count(DISTINCT k) - count(DISTINCT p)
FROM (SELECT customer_id AS k FROM fact_order_item)
LEFT JOIN (SELECT customer_id AS p FROM dim_customer) ON k = p
UNION ALL
SELECT 'fact_order_item', 'product_id',
       count(*), count(*) - count(k), count(k) - count(p), count(DISTINCT k) - count(DISTINCT p)
FROM (SELECT product_id AS k FROM fact_order_item)
LEFT JOIN (SELECT product_id AS p FROM dim_product) ON k = p
UNION ALL
SELECT 'fact_order_item', 'seller_id',
       count(*), count(*) - count(k), count(k) - count(p), count(DISTINCT k) - count(DISTINCT p)
FROM (SELECT seller_id AS k FROM fact_order_item)
LEFT JOIN (SELECT seller_id AS p FROM dim_seller) ON k = p
UNION ALL
SELECT 'fact_order_item', 'date_key',
       count(*), count(*) - count(k), count(k) - count(p), count(DISTINCT k) - count(DISTINCT p)
FROM (SELECT date_key AS k FROM fact_order_item)
LEFT JOIN (SELECT date_key AS p FROM dim_date) ON k = p
UNION ALL
SELECT 'fact_order_item', 'order_time_key',
       count(*), count(*) - count(k), count(k) - count(p), count(DISTINCT k) - count(DISTINCT p)
FROM (SELECT order_time_key AS k FROM fact_order_item)
LEFT JOIN (SELECT time_key AS p FROM dim_time) ON k = p
UNION ALL
SELECT 'fact_payment', 'order_id',
       count(*), count(*) - count(k), count(k) - count(p), count(DISTINCT k) - count(DISTINCT p)
FROM (SELECT order_id AS k FROM fact_payment)
LEFT JOIN (SELECT order_id AS p FROM dim_order) ON k = p
UNION ALL
SELECT 'dim_review', 'order_id',
       count(*), count(*) - count(k), count(k) - count(p), count(DISTINCT k) - count(DISTINCT p)
FROM (SELECT order_id AS k FROM dim_review)
LEFT JOIN (SELECT order_id AS p FROM dim_order) ON k = p
UNION ALL
SELECT 'dim_review', 'product_id',
       count(*), count(*) - count(k), count(k) - count(p), count(DISTINCT k) - count(DISTINCT p)
FROM (SELECT product_id AS k FROM dim_review)
LEFT JOIN (SELECT product_id AS p FROM dim_product) ON k = p
UNION ALL
SELECT 'dim_order', 'customer_id',
       count(*), count(*) - count(k), count(k) - count(p), count(DISTINCT k) - count(DISTINCT p)
FROM (SELECT customer_id AS k FROM dim_order)
LEFT JOIN (SELECT customer_id AS p FROM dim_customer) ON k = p
UNION ALL
SELECT 'dim_customer', 'customer_zip_code_prefix',
       count(*), count(*) - count(k), count(k) - count(p), count(DISTINCT k) - count(DISTINCT p)
FROM (SELECT customer_zip_code_prefix AS k FROM dim_customer)
LEFT JOIN (SELECT zip_code_prefix AS p FROM dim_geolocation) ON k = p
UNION ALL
SELECT 'dim_seller', 'seller_zip_code_prefix',
       count(*), count(*) - count(k), count(k) - count(p), count(DISTINCT k) - count(DISTINCT p)
FROM (SELECT seller_zip_code_prefix AS k FROM dim_seller)
LEFT JOIN (SELECT zip_code_prefix AS p FROM dim_geolocation) ON k = p
