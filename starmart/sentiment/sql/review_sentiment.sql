-- The sentiment of every review.
-- uses: scored_reviews
SELECT review_id, order_id, hit_count, sentiment_label, sentiment_score FROM scored_reviews
