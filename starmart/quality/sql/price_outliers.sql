-- The lines priced ten times above or below the lower median of their product.
SELECT order_id, order_item_id, product_id, seller_id, price,
       quantile_disc(price, 0.5) OVER product AS median_price
FROM raw_order_items
WHERE product_id IS NOT NULL AND price IS NOT NULL
WINDOW product AS (PARTITION BY product_id)
QUALIFY count(*) OVER product >= 3 AND median_price > 0
    AND (price >= 10 * median_price OR 10 * price <= median_price)
