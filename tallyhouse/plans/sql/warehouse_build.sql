SELECT table_name, row_count, amount::DECIMAL(28, 2) AS amount
FROM (
    SELECT 'fct_orders', count(*), sum(payment_value) FROM fct_orders
    UNION ALL SELECT 'fct_order_items', count(*), sum(price) FROM fct_order_items
    UNION ALL SELECT 'fct_order_payments', count(*), sum(payment_value) FROM fct_order_payments
    UNION ALL SELECT 'mart_orders', count(*), sum(payment_value) FROM mart_orders
    UNION ALL SELECT 'mart_sales_performance', count(*), sum(price) FROM mart_sales_performance
    UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'dim_customers', count(*), NULL FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*), NULL FROM dim_products
    UNION ALL SELECT 'dim_sellers', count(*), NULL FROM dim_sellers
    UNION ALL SELECT 'dim_geolocations', count(*), NULL FROM stg_geolocations
    UNION ALL SELECT 'dim_reviews', count(*), NULL FROM dim_reviews
    UNION ALL SELECT 'rpt_cancel_rate', count(*), NULL FROM rpt_cancel_rate
    UNION ALL SELECT 'rpt_delivery_by_state', count(*), NULL FROM rpt_delivery_by_state
    UNION ALL SELECT 'rpt_order_status', count(*), NULL FROM rpt_order_status
) AS totals(table_name, row_count, amount)
