SELECT kafka_partition, kafka_offset, reason, payload
FROM decoded_messages
WHERE reason IS NOT NULL
