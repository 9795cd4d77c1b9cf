-- All sellers by descending revenue, with their shares.
SELECT *, row_number() OVER ranking AS position,
       100 * CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (), 0) AS pct,
       100 * CAST(sum(revenue) OVER ranking AS DOUBLE) / nullif(sum(revenue) OVER (), 0)
           AS cumulative_pct
FROM (
    SELECT seller_id, money_sum(price) AS revenue
    FROM raw_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id
)
WINDOW ranking AS (ORDER BY revenue DESC, seller_id)
