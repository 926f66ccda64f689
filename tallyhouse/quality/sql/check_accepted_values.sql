SELECT *, count(*) AS n_records
FROM (
    SELECT 'stg_orders', 'order_status', order_status
    FROM stg_orders
    WHERE order_status NOT IN ('processing', 'approved', 'created', 'delivered', 'shipped',
                               'canceled', 'invoiced', 'unavailable')
    UNION ALL
    SELECT 'stg_order_payments', 'payment_type', payment_type
    FROM stg_order_payments
    WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
) AS strays(model, column_name, bad_value)
GROUP BY ALL
