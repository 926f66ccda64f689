SELECT *
FROM (
    SELECT order_id, placed_at, placed_at + INTERVAL 7 DAYS AS due_at,
           least(shipped_at, delivered_at) AS shipped_at
    FROM stream_order_state
)
WHERE due_at < (SELECT max(appended_at) FROM order_event_topic)
  AND (shipped_at IS NULL OR shipped_at > due_at)
