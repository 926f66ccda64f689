SELECT md5(coalesce(o.order_id, '_dbt_utils_surrogate_key_null_')) AS order_sk,
       md5(c.customer_unique_id) AS customer_sk,
       (SELECT date_sk FROM dim_date WHERE date_day = o.order_purchase_timestamp::DATE) AS date_sk,
       o.order_id, o.order_status,
       (SELECT sum(payment_value) FROM stg_order_payments p WHERE p.order_id = o.order_id)
           ::DECIMAL(18, 2) AS payment_value,
       o.delivery_days
FROM int_orders_metrics o
JOIN stg_customers c USING (customer_id)
