-- The five products with the highest revenue in each category.
-- uses: product_categories
SELECT category,
       CAST(row_number() OVER (category ORDER BY revenue DESC, product_id) AS INTEGER) AS position,
       product_id, line_count, revenue,
       100 * CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER category, 0) AS category_pct
FROM (
    SELECT category, product_id, count(*) AS line_count, money_sum(price) AS revenue
    FROM raw_order_items JOIN product_categories USING (product_id)
    GROUP BY category, product_id
)
WINDOW category AS (PARTITION BY category)
QUALIFY position <= 5
