SELECT order_sk, product_category_name, price, freight_value, delivery_days
FROM fct_order_items
JOIN dim_products USING (product_sk)
