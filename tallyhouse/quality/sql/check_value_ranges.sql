SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'stg_order_items', 'price', count(*) FROM stg_order_items WHERE price <= 0
    UNION ALL SELECT 'stg_order_items', 'freight_value', count(*)
              FROM stg_order_items WHERE freight_value < 0
    UNION ALL SELECT 'stg_order_payments', 'payment_value', count(*)
              FROM stg_order_payments WHERE payment_value < 0
    UNION ALL SELECT 'stg_order_payments', 'payment_installments', count(*)
              FROM stg_order_payments WHERE payment_installments < 1
    UNION ALL SELECT 'stg_reviews', 'review_score', count(*)
              FROM stg_reviews WHERE review_score NOT IN (1, 2, 3, 4, 5)
    UNION ALL SELECT 'stg_products', 'product_weight_g', count(*)
              FROM stg_products WHERE product_weight_g <= 0
    UNION ALL SELECT 'stg_geolocations', 'geolocation_lat', count(*)
              FROM stg_geolocations WHERE abs(geolocation_lat) > 90
    UNION ALL SELECT 'stg_geolocations', 'geolocation_lng', count(*)
              FROM stg_geolocations WHERE abs(geolocation_lng) > 180
) AS counted(model, column_name, failures)
