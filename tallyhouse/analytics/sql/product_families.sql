-- The lowest id spreads along the links for as long as it improves on a product's label.
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM products_bought_together
), lowest(product_id, family_id) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL
    UNION ALL
    SELECT other, min(changed.family_id)
    FROM lowest changed
    JOIN links USING (product_id)
    JOIN recurring.lowest known ON known.product_id = other
    WHERE changed.family_id < known.family_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size
FROM lowest
