SELECT unnest(['order_placed', 'order_shipped', 'order_delivered']) AS event_type,
       order_id, customer_sk AS customer_id, payment_value AS total_value
FROM fct_orders
