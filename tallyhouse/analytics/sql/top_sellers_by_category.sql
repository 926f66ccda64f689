SELECT product_category_name,
       (row_number() OVER (PARTITION BY product_category_name ORDER BY gmv DESC, seller_id))
           ::INTEGER AS seller_rank,
       seller_id, gmv,
       gmv::DOUBLE / nullif(sum(gmv) OVER (PARTITION BY product_category_name), 0)::DOUBLE
           AS gmv_share
FROM (
    SELECT product_category_name, seller_id, coalesce(sum(price), 0)::DECIMAL(28, 2) AS gmv
    FROM stg_order_items
    JOIN (SELECT DISTINCT product_id, product_category_name FROM stg_products) USING (product_id)
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY seller_rank <= 3
