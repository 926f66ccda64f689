SELECT order_sk, customer_unique_id, date_day, customer_state, order_status,
       payment_value, delivery_days
FROM fct_orders
JOIN dim_customers USING (customer_sk)
JOIN dim_date USING (date_sk)
