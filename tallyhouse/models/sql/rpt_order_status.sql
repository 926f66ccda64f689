SELECT order_status, count(DISTINCT order_sk) AS "count"
FROM mart_orders
GROUP BY ALL
