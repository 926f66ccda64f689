WITH purchases AS (
    SELECT order_id, date_trunc('month', min(order_purchase_timestamp)) AS purchase_month
    FROM stg_orders GROUP BY order_id
), plans AS (
    SELECT CASE WHEN purchase_month IS NULL THEN 'no_purchase_time'
                WHEN payment_installments > date_diff('month', purchase_month, DATE '9999-12-01') + 1
                    THEN 'ends_after_9999' END AS unplaced_reason,
           if(unplaced_reason IS NULL, purchase_month, NULL) AS first_month,
           if(unplaced_reason IS NULL, greatest(payment_installments, 1), 1) AS months,
           (payment_value * 100)::BIGINT AS cents
    FROM stg_order_payments LEFT JOIN purchases USING (order_id)
    WHERE payment_value IS NOT NULL
), dues AS (
    SELECT first_month + to_months(later::INT) AS due, later, unplaced_reason,
           if(later = 0, cents - (months - 1) * (cents // months), cents // months) * 0.01 AS amount
    FROM (SELECT *, unnest(range(months)) AS later FROM plans)
)
SELECT strftime(due, '%Y-%m') AS due_month, unplaced_reason, count(*) AS installments,
       sum(amount)::DECIMAL(28,2) AS amount_due,
       sum(if(later > 0, amount, 0))::DECIMAL(28,2) AS from_earlier_months
FROM dues GROUP BY due_month, unplaced_reason
