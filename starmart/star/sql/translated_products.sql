-- The first row of each product, with the first translation of its category.
SELECT p.*, t.product_category_name_english, t.file_row IS NOT NULL AS is_listed
FROM raw_products p
LEFT JOIN category_translation t USING (product_category_name)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY p.file_row, t.file_row) = 1
