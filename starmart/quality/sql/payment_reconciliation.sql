-- What each order cost against what was paid.
-- uses: fact_payment
SELECT order_id, billed, paid, CAST(paid - billed AS DECIMAL(28, 2)) AS difference,
       CASE WHEN billed IS NULL THEN 'no_lines' WHEN paid IS NULL THEN 'no_payment'
            WHEN paid > billed THEN 'overpaid' WHEN paid < billed THEN 'underpaid'
            ELSE 'match' END AS outcome
FROM (
    SELECT order_id, CAST(money_sum(price) + money_sum(freight_value) AS DECIMAL(28, 2)) AS billed
    FROM raw_order_items
    GROUP BY order_id
)
FULL JOIN (
    SELECT order_id, money_sum(payment_value) AS paid FROM fact_payment GROUP BY order_id
) USING (order_id)
WHERE order_id IS NOT NULL
