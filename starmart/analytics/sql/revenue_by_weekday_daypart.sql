-- Lines, orders and revenue per weekday and time of day.
-- uses: fact_order_item, dim_date, dim_time
SELECT day_of_week, time_of_day, is_weekend,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, money_sum(price) AS revenue
FROM fact_order_item JOIN dim_date USING (date_key) JOIN dim_time ON time_key = order_time_key
GROUP BY day_of_week, time_of_day, is_weekend
