-- Lines, distinct orders and revenue for every subset of year, category and state.
-- uses: customer_orders, product_categories
SELECT CAST(grouping(year, category, customer_state) AS INTEGER) AS total_level,
       year, category, customer_state,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, money_sum(price) AS revenue
FROM (
    SELECT *, CAST(year(order_purchase_timestamp) AS INTEGER) AS year
    FROM raw_order_items
    LEFT JOIN customer_orders USING (order_id)
    LEFT JOIN product_categories USING (product_id)
)
GROUP BY CUBE (year, category, customer_state)
HAVING count(*) > 0
