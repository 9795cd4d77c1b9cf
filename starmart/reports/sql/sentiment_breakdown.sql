-- Rows of the review dimension per sentiment label.
-- uses: dim_review
SELECT sentiment_label, count(*) AS review_count, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM dim_review
GROUP BY sentiment_label
