-- The ten categories with the largest share of low scores, given 100 scored rows.
-- uses: dim_review, product_categories
SELECT category, count(review_score) AS total_reviews,
       count(*) FILTER (review_score <= 2) AS low_reviews,
       100 * low_reviews / total_reviews AS pct_low
FROM dim_review JOIN product_categories USING (product_id)
GROUP BY category
HAVING total_reviews >= 100
ORDER BY pct_low DESC, category
LIMIT 10
