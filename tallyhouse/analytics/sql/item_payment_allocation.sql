WITH amounts AS (
    SELECT order_id, seller_id, product_id,
           (greatest(coalesce(sum(price), 0) + coalesce(sum(freight_value), 0), 0) * 100)::HUGEINT AS amount
    FROM stg_order_items GROUP BY ALL
), lines AS (
    SELECT *, if(sum(amount) OVER (PARTITION BY order_id) = 0, 1, amount) AS weight FROM amounts
), payments AS (
    SELECT order_id, payment_type, (sum(payment_value) * 100)::HUGEINT AS paid
    FROM stg_order_payments WHERE payment_value IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, coalesce(abs(paid) * weight // sum(weight) OVER payment, abs(paid)) AS cents,
           abs(paid) * weight % sum(weight) OVER payment AS cut
    FROM payments LEFT JOIN lines USING (order_id)
    WINDOW payment AS (PARTITION BY order_id, payment_type)
)
SELECT order_id, payment_type, seller_id, product_id,
       ((sign(paid) * (cents + (row_number() OVER (payment ORDER BY cut DESC, seller_id, product_id)
                                <= abs(paid) - sum(cents) OVER payment)::INT))::BIGINT
        * 0.01)::DECIMAL(28, 2) AS allocated_value
FROM shares
WINDOW payment AS (PARTITION BY order_id, payment_type)
