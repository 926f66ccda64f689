SELECT order_id,
       TRY_CAST(regexp_extract(payment_sequential, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
           AS payment_sequential,
       payment_type,
       TRY_CAST(regexp_extract(payment_installments, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER)
           AS payment_installments,
       TRY_CAST(TRY_CAST(regexp_extract(payment_value,
           '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DECIMAL(18, 2))
           AS DECIMAL(10, 2)) AS payment_value
FROM raw_order_payments
