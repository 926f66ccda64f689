WITH days AS (
    SELECT date_day, is_weekend, count(order_sk) AS total_orders,
           coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS payment_value
    FROM dim_date
    LEFT JOIN mart_orders USING (date_day)
    GROUP BY ALL
)
SELECT *,
       (sum(payment_value) OVER (ORDER BY date_day ROWS 6 PRECEDING))::DECIMAL(28, 2)
           AS payment_value_7d,
       (sum(payment_value) OVER (PARTITION BY year(date_day) ORDER BY date_day))::DECIMAL(28, 2)
           AS payment_value_ytd
FROM days
