WITH shipments AS (
    SELECT seller_id, order_id,
           epoch(min(order_delivered_carrier_date) - min(shipping_limit_date)) / 86400 AS days_late
    FROM stg_order_items
    JOIN stg_orders USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, count(*) AS shipments, count(*) FILTER (days_late > 0) AS late_shipments,
       avg(days_late) FILTER (days_late > 0) AS avg_days_late,
       late_shipments / count(*) AS late_rate
FROM shipments
WHERE seller_id IS NOT NULL AND days_late IS NOT NULL
GROUP BY seller_id
