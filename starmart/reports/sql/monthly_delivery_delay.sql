-- Mean days late per purchase month, without the first and last month.
-- uses: order_lateness
SELECT month, avg(days_late) AS avg_days_late, avg(days_late) > 0 AS is_late
FROM order_lateness
WHERE month IS NOT NULL
GROUP BY month
QUALIFY month > min(month) OVER () AND month < max(month) OVER ()
