-- The distance comes from the straight chord between the two points on a unit sphere.
WITH places AS (
    SELECT zip_code_prefix, sin(radians(lat)) AS z,
           cos(radians(lat)) * cos(radians(lng)) AS x, cos(radians(lat)) * sin(radians(lng)) AS y
    FROM zip_centroids
)
SELECT (floor(2 * 6371 * asin(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) / 2)
              / 250) * 250)::INTEGER AS band_km,
       count(*) AS line_count, avg(freight_value)::DOUBLE AS avg_freight,
       avg(delivery_days) AS avg_delivery_days
FROM stg_order_items
JOIN int_orders_metrics USING (order_id)
JOIN stg_customers USING (customer_id)
JOIN stg_sellers USING (seller_id)
LEFT JOIN places a ON a.zip_code_prefix = seller_zip_code_prefix
LEFT JOIN places b ON b.zip_code_prefix = customer_zip_code_prefix
GROUP BY band_km
