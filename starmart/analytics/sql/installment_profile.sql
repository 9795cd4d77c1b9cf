-- Payments per method and number of installments.
-- uses: fact_payment
SELECT *, 100 * CAST(payment_value AS DOUBLE)
              / nullif(sum(payment_value) OVER (PARTITION BY payment_type), 0) AS pct_of_type
FROM (
    SELECT payment_type, payment_installments, count(*) AS payment_count,
           money_sum(p.payment_value) AS payment_value, avg(p.payment_value) AS avg_value
    FROM fact_payment p
    WHERE payment_type IS NOT NULL
    GROUP BY payment_type, payment_installments
)
