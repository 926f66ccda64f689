SELECT * REPLACE (
    CASE WHEN regexp_full_match(event_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
         THEN lower(event_id) END AS event_id)
FROM landed_events
