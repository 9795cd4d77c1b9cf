-- The products that have an English category.
-- uses: translated_products
SELECT product_id, product_category_name_english AS category
FROM translated_products
WHERE product_category_name_english IS NOT NULL
