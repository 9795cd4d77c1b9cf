-- The mean position and the first city and state of each zip prefix.
-- uses: address_points
SELECT zip_code_prefix,
       round_even(avg(lat), 6) AS geolocation_lat, round_even(avg(lng), 6) AS geolocation_lng,
       any_value(geolocation_city ORDER BY file_row) AS geolocation_city,
       any_value(geolocation_state ORDER BY file_row) AS geolocation_state
FROM address_points
GROUP BY zip_code_prefix
