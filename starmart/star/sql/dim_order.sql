-- The first row of each order.
-- uses: order_rows
SELECT * EXCLUDE (file_row)
FROM order_rows
WHERE file_row IN (SELECT min(file_row) FROM raw_orders GROUP BY order_id)
