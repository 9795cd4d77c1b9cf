-- Every review with the lexicon hits and sentiment of its message.
WITH messages AS (
    SELECT row_number() OVER (ORDER BY message) AS id, message,
           regexp_extract_all(lower(message), '\pL+') AS words
    FROM (SELECT DISTINCT review_comment_message AS message FROM raw_order_reviews)
), tokens AS (
    SELECT id, word_class, polarity,
           lag(word_class, 1) OVER in_message AS one_back,
           lag(word_class, 2) OVER in_message AS two_back
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM messages)
    LEFT JOIN sentiment_lexicon USING (word)
    WINDOW in_message AS (PARTITION BY id ORDER BY place)
), tallies AS (
    SELECT id, count(*) AS hits,
           CAST(10000 * sum(greatest(-1, least(1, polarity * CASE
               WHEN one_back = 'intensifier' AND two_back = 'negator' THEN -0.65
               WHEN one_back = 'intensifier' THEN 1.3
               WHEN one_back = 'negator' THEN -0.5
               ELSE 1 END))) AS BIGINT) AS total
    FROM tokens
    WHERE word_class = 'polar' AND polarity IS NOT NULL
    GROUP BY id
)
SELECT r.*, coalesce(hits, 0) AS hit_count,
       CASE WHEN total > 1000 * hits THEN 'Positive' WHEN total < -1000 * hits THEN 'Negative'
            ELSE 'Neutral' END AS sentiment_label,
       CAST(coalesce(round_even(total / hits, 0), 0) AS BIGINT) / 10000 AS sentiment_score
FROM raw_order_reviews r
LEFT JOIN messages ON message = review_comment_message
LEFT JOIN tallies USING (id)
