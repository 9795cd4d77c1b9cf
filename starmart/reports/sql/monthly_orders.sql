-- Orders per purchase month, without the first and last month.
-- uses: dim_order
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       count(DISTINCT order_id) AS order_count
FROM dim_order
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY month
QUALIFY month > min(month) OVER () AND month < max(month) OVER ()
