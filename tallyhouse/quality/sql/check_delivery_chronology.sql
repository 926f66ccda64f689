SELECT order_id, order_approved_at, order_delivered_customer_date
FROM stg_orders
WHERE order_approved_at > order_delivered_customer_date
