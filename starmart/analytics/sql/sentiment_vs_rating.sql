-- How the lexicon reads the worded reviews of each score.
-- uses: scored_reviews
SELECT review_score, count(*) AS review_count,
       100 * count(*) FILTER (hit_count = 0) / count(*) AS pct_without_hit,
       100 * count(*) FILTER (sentiment_label = 'Positive') / count(*) AS pct_positive,
       100 * count(*) FILTER (sentiment_label = 'Negative') / count(*) AS pct_negative,
       avg(sentiment_score) AS avg_sentiment
FROM scored_reviews
WHERE review_score IS NOT NULL AND regexp_matches(review_comment_message, '\pL')
GROUP BY review_score
