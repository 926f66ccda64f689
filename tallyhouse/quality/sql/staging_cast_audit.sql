WITH cells AS (
    SELECT 'raw_orders' AS table_name, name, value
    FROM (UNPIVOT raw_orders ON COLUMNS('_(timestamp|at|date)$'))
    UNION ALL SELECT 'raw_order_items', name, value
    FROM (UNPIVOT raw_order_items ON order_item_id, shipping_limit_date, price, freight_value)
    UNION ALL SELECT 'raw_order_payments', name, value
    FROM (UNPIVOT raw_order_payments ON payment_sequential, payment_installments, payment_value)
    UNION ALL SELECT 'raw_products', name, value
    FROM (UNPIVOT raw_products ON COLUMNS(* EXCLUDE (product_id, product_category_name)))
    UNION ALL SELECT 'raw_order_reviews', name, value
    FROM (UNPIVOT raw_order_reviews ON review_score, review_creation_date, review_answer_timestamp)
    UNION ALL SELECT 'raw_geolocation', name, value
    FROM (UNPIVOT raw_geolocation ON geolocation_lat, geolocation_lng)
), forms AS (
    SELECT *,
           regexp_extract(value, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS as_integer,
           regexp_extract(value, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
               AS as_number,
           regexp_extract(value,
               '^[\s\v]*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?)[\s\v]*$', 1)
               AS as_time
    FROM cells
)
SELECT table_name, name AS column_name, value AS raw_value, count(*) AS n_records
FROM forms
WHERE CASE
    WHEN regexp_matches(name, '_(timestamp|at|date)$') THEN TRY_CAST(as_time AS TIMESTAMP) IS NULL
    WHEN name IN ('price', 'freight_value') THEN TRY_CAST(as_number AS DECIMAL(18, 2)) IS NULL
    WHEN name = 'payment_value'
        THEN TRY_CAST(TRY_CAST(as_number AS DECIMAL(18, 2)) AS DECIMAL(10, 2)) IS NULL
    WHEN table_name = 'raw_geolocation' THEN isfinite(TRY_CAST(as_number AS DOUBLE)) IS NOT TRUE
    ELSE TRY_CAST(as_integer AS INTEGER) IS NULL END
GROUP BY ALL
