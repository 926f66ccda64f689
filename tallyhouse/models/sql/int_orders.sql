SELECT o.order_id, o.customer_id, c.customer_unique_id, o.* EXCLUDE (order_id, customer_id)
FROM stg_orders o
JOIN stg_customers c USING (customer_id)
