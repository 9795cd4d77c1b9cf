-- Delivered orders per lateness bucket.
-- uses: order_lateness
SELECT delivery_status, count(days_late) AS order_count,
       100 * count(days_late) / nullif(sum(count(days_late)) OVER (), 0) AS pct
FROM (VALUES ('On Time'), ('1–7 days late'), ('7+ days late')) buckets (delivery_status)
LEFT JOIN order_lateness USING (delivery_status)
GROUP BY delivery_status
