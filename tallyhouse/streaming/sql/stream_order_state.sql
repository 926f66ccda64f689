SELECT order_id,
       min(event_timestamp) FILTER (event_type = 'order_placed') AS placed_at,
       min(event_timestamp) FILTER (event_type = 'order_shipped') AS shipped_at,
       min(event_timestamp) FILTER (event_type = 'order_delivered') AS delivered_at,
       CASE WHEN delivered_at IS NOT NULL THEN 'delivered'
            WHEN shipped_at IS NOT NULL THEN 'shipped'
            ELSE 'placed' END AS stage,
       count(*) AS event_count
FROM first_valid_messages
WHERE order_id IS NOT NULL AND event_timestamp IS NOT NULL
  AND event_type IN ('order_placed', 'order_shipped', 'order_delivered')
GROUP BY order_id
