-- The percentage of scored rows with one or two stars.
-- uses: dim_review
SELECT 100 * avg(CAST(review_score IN (1, 2) AS INTEGER)) AS pct_low FROM dim_review
