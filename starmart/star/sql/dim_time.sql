-- The clock times at which purchases were made.
-- uses: order_rows
SELECT DISTINCT
       CAST(strftime(t, '%H%M%S') AS INTEGER) AS time_key, strftime(t, '%H:%M:%S') AS full_time,
       CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute,
       CAST(second(t) AS INTEGER) AS second,
       CASE WHEN hour(t) < 5 OR hour(t) > 20 THEN 'Night' WHEN hour(t) < 12 THEN 'Morning'
            WHEN hour(t) < 17 THEN 'Afternoon' ELSE 'Evening' END AS time_of_day
FROM (SELECT order_purchase_timestamp AS t FROM order_rows)
WHERE t IS NOT NULL
