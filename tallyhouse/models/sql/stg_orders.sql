SELECT order_id, customer_id, order_status,
       TRY_CAST(regexp_extract(COLUMNS(* EXCLUDE (order_id, customer_id, order_status)),
           '^[\s\v]*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?)[\s\v]*$', 1)
           AS TIMESTAMP)
FROM raw_orders
