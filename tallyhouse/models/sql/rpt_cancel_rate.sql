-- The rate is worked out in whole hundredths of a percent, so that exact halves go up.
SELECT strftime(date_day, '%Y-%m') AS month_date,
       count(*) AS total_orders,
       count(*) FILTER (order_status = 'canceled') AS canceled_orders,
       ((20000 * canceled_orders + total_orders) // (2 * total_orders) * 0.01)::DECIMAL(10, 2)
           AS cancel_rate_pct
FROM mart_orders
GROUP BY month_date
HAVING total_orders >= 100
ORDER BY month_date
