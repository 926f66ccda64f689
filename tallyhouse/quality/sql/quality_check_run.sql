WITH declared AS (
    SELECT check_kind, model, unnest(column_names) AS column_name
    FROM (VALUES
        ('not_null', 'stg_orders',
         ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp']),
        ('not_null', 'stg_order_items',
         ['order_id', 'order_item_id', 'product_id', 'seller_id', 'price', 'freight_value']),
        ('not_null', 'stg_order_payments',
         ['order_id', 'payment_sequential', 'payment_type', 'payment_installments',
          'payment_value']),
        ('not_null', 'stg_products', ['product_id']),
        ('not_null', 'stg_customers', ['customer_id', 'customer_unique_id']),
        ('not_null', 'stg_sellers', ['seller_id']),
        ('not_null', 'stg_product_category', ['product_category_name']),
        ('not_null', 'stg_order_events', ['event_id']),
        ('unique', 'stg_orders', ['order_id']),
        ('unique', 'stg_products', ['product_id']),
        ('unique', 'stg_customers', ['customer_id']),
        ('unique', 'stg_sellers', ['seller_id']),
        ('unique', 'stg_product_category', ['product_category_name']),
        ('unique', 'stg_order_events', ['event_id']),
        ('accepted_values', 'stg_orders', ['order_status']),
        ('accepted_values', 'stg_order_payments', ['payment_type']),
        ('unique_combination', 'stg_order_items', ['order_item_id']),
        ('unique_combination', 'stg_order_payments', ['payment_sequential']),
        ('chronology', 'stg_orders', ['order_approved_at'])
    ) AS listed(check_kind, model, column_names)
), found AS (
    SELECT 'not_null' AS check_kind, model, column_name FROM check_not_null
    UNION ALL SELECT 'unique', model, column_name FROM check_unique
    UNION ALL SELECT 'accepted_values', model, column_name FROM check_accepted_values
    UNION ALL SELECT 'unique_combination', model,
                     if(model = 'stg_order_items', 'order_item_id', 'payment_sequential')
              FROM check_unique_combinations
    UNION ALL SELECT 'chronology', 'stg_orders', 'order_approved_at' FROM check_delivery_chronology
)
SELECT declared.*, count(found.model) AS failures, if(failures = 0, 'pass', 'fail') AS status
FROM declared
LEFT JOIN found USING (check_kind, model, column_name)
GROUP BY 1, 2, 3
