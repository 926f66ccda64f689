SELECT md5(order_id || '-'
           || coalesce(payment_sequential::VARCHAR, '_dbt_utils_surrogate_key_null_'))
           AS order_payment_sk,
       md5(order_id) AS order_sk, md5(customer_unique_id) AS customer_sk,
       payment_type, payment_installments, payment_value
FROM stg_order_payments
JOIN int_orders USING (order_id)
WHERE customer_unique_id IS NOT NULL
