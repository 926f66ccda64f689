SELECT count(DISTINCT order_sk) AS total_orders,
       sum(price)::DECIMAL(28, 2) AS gmv,
       sum(freight_value)::DECIMAL(28, 2) AS total_freight_revenue,
       gmv::DOUBLE / total_orders AS avg_ticket
FROM fct_order_items
