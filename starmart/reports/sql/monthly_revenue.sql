-- Item revenue per purchase month, without the first and last month.
-- uses: fact_order_item, dim_order
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       money_sum(price) AS revenue
FROM fact_order_item JOIN dim_order USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY month
QUALIFY month > min(month) OVER () AND month < max(month) OVER ()
