WITH points AS (
    SELECT dense_rank() OVER (
        ORDER BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng) AS point
    FROM stg_geolocations
), stored(model, keys) AS (
    SELECT 'dim_customers', list(customer_sk) FROM dim_customers
    UNION ALL SELECT 'dim_products', list(product_sk) FROM dim_products
    UNION ALL SELECT 'dim_sellers', list(seller_sk) FROM dim_sellers
    UNION ALL SELECT 'dim_geolocations', list(point::VARCHAR) FROM points
    UNION ALL SELECT 'dim_reviews', list(review_sk) FROM dim_reviews
    UNION ALL SELECT 'fct_orders', list(order_sk) FROM fct_orders
    UNION ALL SELECT 'fct_order_items', list(order_item_sk) FROM fct_order_items
    UNION ALL SELECT 'fct_order_payments', list(order_payment_sk) FROM fct_order_payments
)
SELECT model,
       (SELECT count(*) FROM unnest(keys)) AS row_count,
       (SELECT count(*) - count(k) FROM unnest(keys) AS t(k)) AS null_keys,
       (SELECT count(DISTINCT k) FROM unnest(keys) AS t(k)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT k FROM unnest(keys) AS t(k) GROUP BY k HAVING count(k) > 1))
           AS repeated_keys,
       if(list_unique(keys) < len(keys), 'fail', 'pass') AS status
FROM stored
