SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month_date,
       count(DISTINCT order_id) AS purchased,
       count(DISTINCT order_id) FILTER (coalesce(order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date) IS NOT NULL) AS approved,
       count(DISTINCT order_id) FILTER (coalesce(order_delivered_carrier_date,
           order_delivered_customer_date) IS NOT NULL) AS shipped,
       count(DISTINCT order_id) FILTER (order_delivered_customer_date IS NOT NULL) AS delivered,
       delivered / purchased AS delivered_rate
FROM stg_orders
WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY month_date
