-- The value paid by each method and its share.
-- uses: fact_payment
SELECT *, 100 * CAST(payment_value AS DOUBLE) / nullif(sum(payment_value) OVER (), 0) AS pct
FROM (
    SELECT payment_type, money_sum(payment_value) AS payment_value
    FROM fact_payment
    WHERE payment_type IS NOT NULL
    GROUP BY payment_type
)
