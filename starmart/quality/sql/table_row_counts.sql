-- The rows of each export and star table.
-- uses: dim_customer, dim_seller, dim_product, dim_date, dim_time, dim_geolocation, dim_order
-- uses: dim_review, fact_order_item, fact_payment
SELECT 'raw_customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'raw_sellers', count(*) FROM raw_sellers
UNION ALL SELECT 'raw_products', count(*) FROM raw_products
UNION ALL SELECT 'category_translation', count(*) FROM category_translation
UNION ALL SELECT 'raw_geolocation', count(*) FROM raw_geolocation
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'raw_order_payments', count(*) FROM raw_order_payments
UNION ALL SELECT 'raw_order_reviews', count(*) FROM raw_order_reviews
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'dim_geolocation', count(*) FROM dim_geolocation
UNION ALL SELECT 'dim_order', count(*) FROM dim_order
UNION ALL SELECT 'dim_review', count(*) FROM dim_review
UNION ALL SELECT 'fact_order_item', count(*) FROM fact_order_item
UNION ALL SELECT 'fact_payment', count(*) FROM fact_payment
