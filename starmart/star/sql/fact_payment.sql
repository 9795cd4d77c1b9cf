-- Each payment with its composite id and numeric values.
SELECT order_id || '_' || payment_sequential AS payment_id, order_id, payment_sequential,
       payment_type,
       read_whole(payment_installments) AS payment_installments,
       read_money(payment_value) AS payment_value
FROM raw_order_payments
