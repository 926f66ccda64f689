SELECT customer_state, avg(delivery_days) AS avg_delivery_days
FROM mart_orders
GROUP BY ALL
