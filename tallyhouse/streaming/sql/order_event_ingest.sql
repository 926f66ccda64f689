-- Every column but ingested_at, which comes from the clock.
SELECT event_id, event_type, order_id, customer_id, total_value, event_timestamp,
       kafka_offset, kafka_partition
FROM first_valid_messages
