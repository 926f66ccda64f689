SELECT l.event_id, l.kafka_partition, l.kafka_offset,
       CASE WHEN l.kafka_partition IS NULL OR l.kafka_offset IS NULL THEN 'no_lineage'
            WHEN m.kafka_offset IS NULL THEN 'expired'
            WHEN m.reason IS NULL AND m.event_id = lower(l.event_id) THEN 'confirmed'
            ELSE 'mismatch' END AS status,
       m.payload
FROM landed_events l
LEFT JOIN decoded_messages m
    ON m.kafka_partition = l.kafka_partition AND m.kafka_offset = l.kafka_offset
