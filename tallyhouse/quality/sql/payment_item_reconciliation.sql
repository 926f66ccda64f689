WITH bills AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS total
    FROM stg_order_items
    GROUP BY ALL
), receipts AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS total
    FROM stg_order_payments
    GROUP BY ALL
)
SELECT order_id, coalesce(bills.total, 0)::DECIMAL(28, 2) AS billed,
       coalesce(receipts.total, 0)::DECIMAL(28, 2) AS paid,
       (paid - billed)::DECIMAL(28, 2) AS difference,
       CASE WHEN bills.total IS NULL THEN 'no_items'
            WHEN receipts.total IS NULL THEN 'no_payment'
            WHEN difference > 0 THEN 'overpaid'
            WHEN difference < 0 THEN 'underpaid' END AS finding
FROM bills
FULL JOIN receipts USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL
