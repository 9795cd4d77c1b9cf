-- From the exported lines to the total of the monthly revenue report.
-- uses: dim_order, monthly_revenue
WITH lines AS (
    SELECT order_id, price, o.order_id IS NOT NULL AS is_known,
           CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
    FROM raw_order_items LEFT JOIN dim_order o USING (order_id)
), shown AS (
    SELECT * FROM lines SEMI JOIN monthly_revenue USING (month)
), later_order_rows AS (
    SELECT * FROM raw_orders QUALIFY file_row > min(file_row) OVER (PARTITION BY order_id)
)
SELECT 1 AS position, 'exported' AS step, count(*) AS line_count, money_sum(price) AS revenue
FROM lines
UNION ALL
SELECT 2, 'unknown_order', -count(*), -money_sum(price) FROM lines WHERE NOT is_known
UNION ALL
SELECT 3, 'no_purchase_time', -count(*), -money_sum(price)
FROM lines WHERE is_known AND month IS NULL
UNION ALL
SELECT 4, 'edge_month', -count(*), -money_sum(price)
FROM lines ANTI JOIN monthly_revenue USING (month) WHERE month IS NOT NULL
UNION ALL
SELECT 5, 'repeated_order', count(*), money_sum(price)
FROM shown JOIN later_order_rows USING (order_id)
UNION ALL
SELECT 6, 'reported', count(*), (SELECT money_sum(revenue) FROM monthly_revenue)
FROM shown JOIN raw_orders USING (order_id)
