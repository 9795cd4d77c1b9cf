-- Every order but a person's first, with the days since the one before.
-- uses: purchases
SELECT order_id, customer_unique_id, row_number() OVER person AS order_number,
       lag(order_id) OVER person AS previous_order_id,
       date_diff('second', lag(bought) OVER person, bought) // 86400 AS gap_days
FROM purchases
WINDOW person AS (PARTITION BY customer_unique_id ORDER BY bought, order_id)
QUALIFY order_number > 1
