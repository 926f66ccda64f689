WITH spending AS (
    SELECT customer_unique_id, count(*) AS total_orders,
           coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS total_spent
    FROM (SELECT DISTINCT customer_unique_id, order_sk, payment_value FROM mart_orders)
    GROUP BY ALL
), activity AS (
    SELECT customer_unique_id, min(date_day) AS first_day, max(date_day) AS last_day
    FROM mart_orders
    GROUP BY ALL
)
SELECT *, (1 + 10 * (row_number() OVER (ORDER BY total_spent DESC, customer_unique_id) - 1)
           // count(*) OVER ())::INTEGER AS spend_decile
FROM spending
JOIN activity USING (customer_unique_id)
