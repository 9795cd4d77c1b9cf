-- Each spelling of a city with the commonest one that folds alike.
SELECT *, first_value(geolocation_city) OVER (
           PARTITION BY geolocation_state, folded_city ORDER BY row_count DESC, geolocation_city
       ) AS usual_city
FROM (
    SELECT geolocation_state, geolocation_city,
           trim(regexp_replace(
               strip_accents(lower(geolocation_city)), '[\pZ\t-\r\x{85}]+', ' ', 'g'
           )) AS folded_city,
           count(*) AS row_count
    FROM raw_geolocation
    GROUP BY geolocation_state, geolocation_city
)
WHERE geolocation_state IS NOT NULL AND folded_city <> ''
