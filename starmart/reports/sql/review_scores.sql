-- Rows of the review dimension per score.
-- uses: dim_review
SELECT review_score, count(*) AS review_count
FROM dim_review
WHERE review_score IS NOT NULL
GROUP BY review_score
