-- The keys that occur more than once.
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT version) AS version_count,
       min(file_row) AS kept_file_row
FROM (
    SELECT 'raw_customers' AS table_name, customer_id AS key_value, file_row,
           dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (file_row)))) AS version
    FROM raw_customers
    UNION ALL
    SELECT 'raw_sellers' AS table_name, seller_id AS key_value, file_row,
           dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (file_row)))) AS version
    FROM raw_sellers
    UNION ALL
    SELECT 'raw_products' AS table_name, product_id AS key_value, file_row,
           dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (file_row)))) AS version
    FROM raw_products
    UNION ALL
    SELECT 'raw_orders' AS table_name, order_id AS key_value, file_row,
           dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (file_row)))) AS version
    FROM raw_orders
    UNION ALL
    SELECT 'category_translation' AS table_name, product_category_name AS key_value, file_row,
           dense_rank() OVER (ORDER BY row(*COLUMNS(* EXCLUDE (file_row)))) AS version
    FROM category_translation
)
GROUP BY table_name, key_value
HAVING count(*) > 1
