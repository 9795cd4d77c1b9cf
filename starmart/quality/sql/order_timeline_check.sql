-- Each order's missing and reversed times.
-- uses: dim_order
WITH times AS (
    SELECT *
    FROM dim_order o (order_id, customer_id, status, bought, approved, handed, arrived, due)
    WHERE order_id IS NOT NULL
)
SELECT order_id, problem, gap_seconds
FROM (
    SELECT order_id,
           date_diff('second', approved, bought) AS approved_before_purchase,
           date_diff('second', handed, approved) AS handover_before_approval,
           date_diff('second', arrived, handed) AS delivery_before_handover,
           date_diff('second', arrived, bought) AS delivery_before_purchase
    FROM times
) UNPIVOT (gap_seconds FOR problem IN (COLUMNS('_before_')))
WHERE gap_seconds > 0
UNION ALL
SELECT order_id, 'no_purchase_time', NULL FROM times WHERE bought IS NULL
UNION ALL
SELECT order_id, 'delivered_without_times', NULL FROM times
WHERE status = 'delivered' AND (arrived IS NULL OR due IS NULL)
