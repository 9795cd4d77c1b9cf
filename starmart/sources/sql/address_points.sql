-- The address points whose zip prefix is readable.
SELECT file_row,
       read_whole(geolocation_zip_code_prefix) AS zip_code_prefix,
       CASE WHEN isfinite(geolocation_lat) THEN geolocation_lat END AS lat,
       CASE WHEN isfinite(geolocation_lng) THEN geolocation_lng END AS lng,
       geolocation_city, geolocation_state
FROM raw_geolocation
WHERE zip_code_prefix IS NOT NULL
