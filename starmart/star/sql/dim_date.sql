-- The days on which purchases were made.
-- uses: order_rows
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name,
       isodow(d) >= 6 AS is_weekend
FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d FROM order_rows)
WHERE d IS NOT NULL
