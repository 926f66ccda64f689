-- One row per staged row and required column.
SELECT model, row_id, unnest(map_keys(required)) AS column_name,
       unnest(map_values(required)) IS NULL AS is_missing
FROM (
    SELECT 'stg_orders' AS model, order_id AS row_id,
           MAP {'order_id': order_id, 'customer_id': customer_id, 'order_status': order_status,
                'order_purchase_timestamp': order_purchase_timestamp::VARCHAR} AS required
    FROM stg_orders
    UNION ALL
    SELECT 'stg_order_items', order_id,
           MAP {'order_id': order_id, 'order_item_id': order_item_id::VARCHAR,
                'product_id': product_id, 'seller_id': seller_id,
                'price': price::VARCHAR, 'freight_value': freight_value::VARCHAR}
    FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_payments', order_id,
           MAP {'order_id': order_id, 'payment_sequential': payment_sequential::VARCHAR,
                'payment_type': payment_type, 'payment_installments': payment_installments::VARCHAR,
                'payment_value': payment_value::VARCHAR}
    FROM stg_order_payments
    UNION ALL
    SELECT 'stg_products', product_id, MAP {'product_id': product_id} FROM stg_products
    UNION ALL
    SELECT 'stg_customers', customer_id,
           MAP {'customer_id': customer_id, 'customer_unique_id': customer_unique_id}
    FROM stg_customers
    UNION ALL
    SELECT 'stg_sellers', seller_id, MAP {'seller_id': seller_id} FROM stg_sellers
    UNION ALL
    SELECT 'stg_product_category', product_category_name,
           MAP {'product_category_name': product_category_name}
    FROM stg_product_category
    UNION ALL
    SELECT 'stg_order_events', event_id, MAP {'event_id': event_id} FROM stg_order_events
)
