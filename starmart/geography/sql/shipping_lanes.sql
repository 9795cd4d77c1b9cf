-- Lines, freight and mean distance between each pair of states.
-- uses: customer_orders, dim_seller, prefix_positions
SELECT seller_state, customer_state, count(*) AS line_count, money_sum(freight_value) AS freight,
       count(s.lat + c.lat) AS located_lines,
       avg(great_circle_km(s.lat, s.lng, c.lat, c.lng)) AS avg_distance_km
FROM raw_order_items
JOIN customer_orders USING (order_id)
JOIN dim_seller USING (seller_id)
LEFT JOIN prefix_positions s ON s.zip_code_prefix = seller_zip_code_prefix
LEFT JOIN prefix_positions c ON c.zip_code_prefix = customer_zip_code_prefix
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY seller_state, customer_state
