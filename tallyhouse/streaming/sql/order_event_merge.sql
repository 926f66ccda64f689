-- Every column but ingested_at, which comes from the clock.
SELECT * EXCLUDE (ingested_at), false AS is_new
FROM landed_events
UNION ALL
SELECT *, true
FROM order_event_ingest
WHERE event_id NOT IN (SELECT lower(event_id) FROM landed_events)
