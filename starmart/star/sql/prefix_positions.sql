-- The unrounded mean position of each zip prefix that has one.
-- uses: address_points
SELECT zip_code_prefix, avg(lat) AS lat, avg(lng) AS lng
FROM address_points
GROUP BY zip_code_prefix
HAVING count(lat) > 0 AND count(lng) > 0
