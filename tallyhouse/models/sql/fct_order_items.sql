SELECT md5(coalesce(order_id, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(order_item_id::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS order_item_sk,
       md5(coalesce(order_id, '_dbt_utils_surrogate_key_null_')) AS order_sk,
       md5(customer_unique_id) AS customer_sk, product_sk, seller_sk,
       (SELECT date_sk FROM dim_date WHERE date_day = shipping_limit_date::DATE) AS date_sk,
       order_id, order_item_id, price, freight_value, delivery_days
FROM stg_order_items
LEFT JOIN int_orders_metrics USING (order_id)
LEFT JOIN stg_customers USING (customer_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_sellers USING (seller_id)
