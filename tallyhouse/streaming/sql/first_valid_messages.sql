SELECT *
FROM decoded_messages
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY appended_at, kafka_partition, kafka_offset) = 1
