-- The ten categories with the highest item revenue.
-- uses: fact_order_item, product_categories
SELECT category, money_sum(price) AS revenue
FROM fact_order_item JOIN product_categories USING (product_id)
GROUP BY category
ORDER BY revenue DESC, category
LIMIT 10
