-- How often the reviews that hold each word score low.
WITH worded AS (
    SELECT review_score <= 2 AS is_low,
           list_distinct(regexp_extract_all(lower(review_comment_message), '\pL+')) AS words
    FROM raw_order_reviews
    WHERE review_score IS NOT NULL AND len(words) > 0
)
SELECT word, count(*) AS review_count, count(*) FILTER (is_low) AS low_count,
       100 * low_count / review_count AS pct_low,
       pct_low / (SELECT nullif(100 * avg(CAST(is_low AS INTEGER)), 0) FROM worded) AS lift,
       word IN (SELECT word FROM sentiment_lexicon) AS in_lexicon
FROM (SELECT is_low, unnest(words) AS word FROM worded)
GROUP BY word
HAVING count(*) >= 10
