WITH child_values(child_model, column_name, parent_model, value) AS (
    SELECT 'fct_order_items', 'customer_sk', 'dim_customers', list(customer_sk) FROM fct_order_items
    UNION ALL
    SELECT 'fct_order_items', 'seller_sk', 'dim_sellers', list(seller_sk) FROM fct_order_items
    UNION ALL
    SELECT 'stg_orders', 'customer_id', 'stg_customers', list(customer_id) FROM stg_orders
    UNION ALL
    SELECT 'stg_order_items', 'order_id', 'stg_orders', list(order_id) FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_items', 'product_id', 'stg_products', list(product_id) FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_items', 'seller_id', 'stg_sellers', list(seller_id) FROM stg_order_items
    UNION ALL
    SELECT 'stg_order_payments', 'order_id', 'stg_orders', list(order_id) FROM stg_order_payments
    UNION ALL
    SELECT 'stg_reviews', 'order_id', 'stg_orders', list(order_id) FROM stg_reviews
), parent_values(parent_model, value) AS (
    SELECT 'dim_customers', customer_sk FROM dim_customers
    UNION SELECT 'dim_sellers', seller_sk FROM dim_sellers
    UNION SELECT 'stg_customers', customer_id FROM stg_customers
    UNION SELECT 'stg_orders', order_id FROM stg_orders
    UNION SELECT 'stg_products', product_id FROM stg_products
    UNION SELECT 'stg_sellers', seller_id FROM stg_sellers
)
-- The appended null counts nowhere, but keeps the row of a relationship whose child is empty.
SELECT child_model, column_name, parent_model, count(c.value) AS checked_rows,
       count(c.value) FILTER (p.value IS NULL) AS orphan_rows,
       count(DISTINCT c.value) FILTER (p.value IS NULL) AS orphan_values
FROM (SELECT * REPLACE (unnest(list_append(value, NULL)) AS value) FROM child_values) c
LEFT JOIN parent_values p USING (parent_model, value)
GROUP BY ALL
