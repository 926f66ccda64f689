SELECT order_id,
       TRY_CAST(regexp_extract(order_item_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
           AS order_item_id,
       product_id, seller_id,
       TRY_CAST(regexp_extract(shipping_limit_date,
           '^[\s\v]*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?)[\s\v]*$', 1)
           AS TIMESTAMP) AS shipping_limit_date,
       TRY_CAST(regexp_extract(COLUMNS(['price', 'freight_value']),
           '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DECIMAL(18, 2))
FROM raw_order_items
