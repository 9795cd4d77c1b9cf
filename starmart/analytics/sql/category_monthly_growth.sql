-- Each category's gapless monthly revenue with running total and growth.
-- uses: dim_order, product_categories
WITH sold AS (
    SELECT category, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, price
    FROM raw_order_items JOIN dim_order USING (order_id) JOIN product_categories USING (product_id)
    WHERE order_purchase_timestamp IS NOT NULL
), calendar AS (
    SELECT category,
           CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sold
    GROUP BY category
), monthly AS (
    SELECT category, month, money_sum(price) AS revenue
    FROM calendar LEFT JOIN sold USING (category, month)
    GROUP BY category, month
)
SELECT *, CAST(sum(revenue) OVER w AS DECIMAL(28, 2)) AS running_revenue,
       100 * CAST(revenue - lag(revenue, 1) OVER w AS DOUBLE)
           / nullif(lag(revenue, 1) OVER w, 0) AS month_growth_pct,
       100 * CAST(revenue - lag(revenue, 12) OVER w AS DOUBLE)
           / nullif(lag(revenue, 12) OVER w, 0) AS year_growth_pct
FROM monthly
WINDOW w AS (PARTITION BY category ORDER BY month)
