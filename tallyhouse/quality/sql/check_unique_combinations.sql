SELECT *, count(*) AS n_records
FROM (
    SELECT 'stg_order_items', order_id, order_item_id FROM stg_order_items
    UNION ALL SELECT 'stg_order_payments', order_id, payment_sequential FROM stg_order_payments
) AS numbered(model, order_id, sequence_no)
GROUP BY ALL
HAVING count(*) > 1
