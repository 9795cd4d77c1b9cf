-- People with one order and with more.
-- uses: customer_orders
SELECT segment, count(orders) AS customer_count,
       100 * count(orders) / nullif(sum(count(orders)) OVER (), 0) AS pct
FROM (VALUES ('One-time', 1), ('Repeat (2+)', 2)) segments (segment, threshold)
LEFT JOIN (
    SELECT count(*) AS orders
    FROM customer_orders
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
) ON least(orders, 2) = threshold
GROUP BY segment
