WITH lines AS (
    SELECT order_id, price, freight_value, customer_state, product_category_name,
           strftime(order_purchase_timestamp, '%Y-%m') AS month_date
    FROM stg_order_items
    JOIN int_orders USING (order_id)
    JOIN dim_products USING (product_id)
    LEFT JOIN dim_customers USING (customer_unique_id)
)
SELECT ['msc', 'ms', 'mc', 'm', 'sc', 's', 'c', 'all']
           [1 + grouping(month_date, customer_state, product_category_name)] AS grouped_by,
       month_date, customer_state, product_category_name,
       count(DISTINCT order_id) AS total_orders,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS gmv,
       coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS total_freight_revenue,
       gmv::DOUBLE / total_orders AS avg_ticket
FROM lines
GROUP BY CUBE (month_date, customer_state, product_category_name)
HAVING count(*) > 0
