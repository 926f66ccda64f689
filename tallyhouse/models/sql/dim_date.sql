SELECT md5(strftime(d, '%Y-%m-%d')) AS date_sk, d::DATE AS date_day,
       year(d)::INTEGER AS year, month(d)::INTEGER AS month, quarter(d)::INTEGER AS quarter,
       rpad(dayname(d), 9, ' ') AS day_of_week, isodow(d) > 5 AS is_weekend
FROM generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY) AS calendar(d)
