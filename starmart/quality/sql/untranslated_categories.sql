-- The products and sales of each category that has no English name.
-- uses: translated_products
SELECT product_category_name,
       CASE WHEN product_category_name IS NULL THEN 'no_category'
            WHEN is_listed THEN 'null_translation' ELSE 'no_translation' END AS reason,
       count(DISTINCT p.product_id) AS product_count, count(i.product_id) AS line_count,
       money_sum(price) AS revenue
FROM translated_products p LEFT JOIN raw_order_items i USING (product_id)
WHERE p.product_id IS NOT NULL AND product_category_name_english IS NULL
GROUP BY 1, 2
