WITH bought AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS own_orders
    FROM raw_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM bought)
           / (a.own_orders * b.own_orders) AS lift
FROM bought a
JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.own_orders, b.own_orders
HAVING count(*) >= 2
