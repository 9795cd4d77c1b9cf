-- Orders placed, open and overdue on each day.
-- uses: dim_order
WITH counted AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS bought,
           CAST(order_delivered_customer_date AS DATE) AS arrived,
           CAST(order_estimated_delivery_date AS DATE) AS due
    FROM dim_order
    WHERE order_id IS NOT NULL AND bought IS NOT NULL AND (
        arrived >= bought
        OR (arrived IS NULL AND order_status IN ('created', 'approved', 'shipped'))
    )
), calendar AS (
    SELECT CAST(unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY)) AS DATE) AS day
    FROM counted
)
SELECT day, count(*) FILTER (bought = day) AS placed_orders,
       count(bought) FILTER (arrived IS NULL OR arrived > day) AS open_orders,
       count(bought) FILTER ((arrived IS NULL OR arrived > day) AND due < day) AS overdue_orders
FROM calendar
LEFT JOIN counted ON day BETWEEN bought AND coalesce(arrived, DATE '9999-12-31')
GROUP BY day
