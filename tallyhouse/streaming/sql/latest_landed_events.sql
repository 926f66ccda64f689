SELECT event_id, event_type, order_id, total_value, ingested_at
FROM landed_events
ORDER BY ingested_at DESC NULLS FIRST, event_id
LIMIT 10
