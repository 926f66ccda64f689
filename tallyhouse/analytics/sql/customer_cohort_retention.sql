WITH people AS (
    SELECT customer_unique_id, date_trunc('month', min(date_day)) AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM mart_orders
    GROUP BY customer_unique_id
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, date_day)::INTEGER AS months_since,
       count(DISTINCT customer_unique_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM mart_orders
JOIN people USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
