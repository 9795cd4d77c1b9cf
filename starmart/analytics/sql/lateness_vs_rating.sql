-- Scores and sentiment per lateness bucket.
-- uses: scored_reviews, order_lateness
SELECT delivery_status, count(*) AS review_count, avg(review_score) AS avg_score,
       100 * count(*) FILTER (review_score <= 2) / count(*) AS pct_low,
       100 * count(*) FILTER (sentiment_label = 'Negative') / count(*) AS pct_negative
FROM scored_reviews JOIN order_lateness USING (order_id)
WHERE review_score IS NOT NULL
GROUP BY delivery_status
