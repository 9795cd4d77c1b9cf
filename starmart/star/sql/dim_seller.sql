-- The first row of each seller.
SELECT seller_id, read_whole(seller_zip_code_prefix) AS seller_zip_code_prefix,
       seller_city, seller_state
FROM raw_sellers
WHERE file_row IN (SELECT min(file_row) FROM raw_sellers GROUP BY seller_id)
