SELECT year, quarter, day_of_week, is_weekend,
       count(DISTINCT date_day) AS days, count(order_sk) AS total_orders,
       coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS payment_value,
       total_orders / days AS orders_per_day
FROM dim_date
LEFT JOIN fct_orders USING (date_sk)
GROUP BY year, quarter, day_of_week, is_weekend
