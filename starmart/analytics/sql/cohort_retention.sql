-- The people of each monthly cohort who order in each later month.
-- uses: purchases
WITH people AS (
    SELECT customer_unique_id, CAST(date_trunc('month', min(bought)) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM purchases
    GROUP BY customer_unique_id
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, bought) AS INTEGER) AS months_since,
       count(DISTINCT customer_unique_id) AS active_people, cohort_size,
       100 * active_people / cohort_size AS pct
FROM purchases JOIN people USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
