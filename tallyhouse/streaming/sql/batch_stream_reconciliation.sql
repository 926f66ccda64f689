WITH streamed AS (
    SELECT order_id, count(*) AS events,
           first(total_value ORDER BY event_timestamp DESC NULLS LAST, event_id)
               FILTER (total_value IS NOT NULL) AS stream_value
    FROM order_event_merge
    GROUP BY order_id
), built AS (
    SELECT DISTINCT order_id, payment_value AS batch_value, true AS in_fact
    FROM fct_orders
)
SELECT order_id, coalesce(events, 0) AS event_count, stream_value, batch_value,
       CASE WHEN in_fact IS NULL THEN 'stream_only'
            WHEN events IS NULL THEN 'batch_only'
            WHEN stream_value IS NULL OR batch_value IS NULL THEN 'value_missing'
            WHEN stream_value != batch_value THEN 'value_differs'
            ELSE 'match' END AS verdict
FROM streamed
FULL JOIN built USING (order_id)
WHERE order_id IS NOT NULL
