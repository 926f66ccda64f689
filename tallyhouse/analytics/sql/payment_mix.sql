SELECT payment_type, count(*) AS payments,
       count(*) / (SELECT count(*) FROM fct_order_payments) AS payment_share,
       coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS payment_value,
       count(*) FILTER (payment_installments > 1) / count(*) AS installment_rate
FROM fct_order_payments
GROUP BY payment_type
