WITH built AS (
    SELECT order_id, min(order_status) AS batch_status, true AS is_stored
    FROM int_orders
    GROUP BY order_id
), streamed AS (
    SELECT order_id, arg_max(status, step) AS event_status
    FROM first_valid_messages
    JOIN (VALUES ('order_placed', 1, 'created'), ('order_shipped', 2, 'shipped'),
                 ('order_delivered', 3, 'delivered')) AS meanings(event_type, step, status)
        USING (event_type)
    GROUP BY order_id
)
SELECT order_id, batch_status,
       CASE WHEN is_stored IS NULL THEN event_status
            WHEN event_status = 'created' OR batch_status IN ('delivered', 'canceled')
                THEN batch_status
            ELSE coalesce(event_status, batch_status) END AS order_status,
       CASE WHEN is_stored IS NULL THEN 'inserted'
            WHEN order_status IS DISTINCT FROM batch_status THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM built
FULL JOIN streamed USING (order_id)
WHERE order_id IS NOT NULL
