SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
       rank() OVER (ORDER BY units DESC) AS units_rank
FROM (
    SELECT product_category_name, count(*) AS units,
           coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
           count(DISTINCT order_sk) AS total_orders
    FROM mart_sales_performance
    GROUP BY ALL
)
