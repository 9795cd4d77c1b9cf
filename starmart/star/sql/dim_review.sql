-- Each review once per distinct product of its order, with its sentiment.
-- uses: scored_reviews
SELECT review_id, order_id, product_id, review_score, review_comment_title, review_comment_message,
       sentiment_label, sentiment_score,
       read_time(review_creation_date) AS review_creation_date,
       read_time(review_answer_timestamp) AS review_answer_timestamp
FROM scored_reviews
LEFT JOIN (SELECT DISTINCT order_id, product_id FROM raw_order_items) USING (order_id)
