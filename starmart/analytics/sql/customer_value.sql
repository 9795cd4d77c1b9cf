-- Each person's recency, orders and spend.
-- uses: purchases
SELECT customer_unique_id,
       CAST(date_diff('day', CAST(max(bought) AS DATE), CAST(max(max(bought)) OVER () AS DATE))
            AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS order_count, money_sum(price) AS spend
FROM purchases LEFT JOIN raw_order_items USING (order_id)
GROUP BY customer_unique_id
