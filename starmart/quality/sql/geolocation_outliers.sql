-- The points more than 50 km from the median position of their prefix.
-- uses: address_points
SELECT file_row, zip_code_prefix, great_circle_km(lat, lng, mid_lat, mid_lng) AS distance_km
FROM (
    SELECT *, median(lat) OVER prefix AS mid_lat, median(lng) OVER prefix AS mid_lng
    FROM address_points
    WHERE lat IS NOT NULL AND lng IS NOT NULL
    WINDOW prefix AS (PARTITION BY zip_code_prefix)
)
WHERE distance_km > 50
