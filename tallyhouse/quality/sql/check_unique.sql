SELECT *, count(*) AS n_records
FROM (
    SELECT 'stg_orders', 'order_id', order_id FROM stg_orders
    UNION ALL SELECT 'stg_products', 'product_id', product_id FROM stg_products
    UNION ALL SELECT 'stg_customers', 'customer_id', customer_id FROM stg_customers
    UNION ALL SELECT 'stg_sellers', 'seller_id', seller_id FROM stg_sellers
    UNION ALL SELECT 'stg_product_category', 'product_category_name', product_category_name
              FROM stg_product_category
    UNION ALL SELECT 'stg_order_events', 'event_id', event_id FROM stg_order_events
) AS staged_keys(model, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
