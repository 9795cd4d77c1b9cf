-- Each product with its English category and integer measures.
-- uses: translated_products
SELECT product_id, product_category_name_english,
       read_whole(product_weight_g) AS product_weight_g,
       read_whole(product_length_cm) AS product_length_cm,
       read_whole(product_height_cm) AS product_height_cm,
       read_whole(product_width_cm) AS product_width_cm
FROM translated_products
