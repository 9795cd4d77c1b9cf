-- Nearest-rank percentiles of each delivery stage per state.
-- uses: customer_orders
WITH stages AS (
    SELECT customer_state,
           date_diff('second', order_purchase_timestamp, order_approved_at) AS approval,
           date_diff('second', order_approved_at, order_delivered_carrier_date) AS handling,
           date_diff('second', order_delivered_carrier_date, order_delivered_customer_date)
               AS transit,
           date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS total
    FROM customer_orders
    WHERE order_status = 'delivered' AND customer_state IS NOT NULL
), sorted AS (
    SELECT customer_state, stage, count(*) AS n, list(duration ORDER BY duration) AS durations
    FROM stages UNPIVOT (duration FOR stage IN (approval, handling, transit, total))
    WHERE duration >= 0
    GROUP BY customer_state, stage
)
SELECT customer_state, stage, n AS order_count,
       durations[(50 * n + 99) // 100] AS p50_seconds,
       durations[(90 * n + 99) // 100] AS p90_seconds,
       durations[(99 * n + 99) // 100] AS p99_seconds
FROM sorted
