SELECT kafka_partition, max(kafka_offset) AS last_offset, stored_offset,
       count(*) FILTER ((kafka_offset <= stored_offset) IS NOT TRUE) AS pending_messages,
       min(appended_at) FILTER ((kafka_offset <= stored_offset) IS NOT TRUE) AS oldest_pending_at
FROM order_event_topic
LEFT JOIN (
    SELECT kafka_partition, max(kafka_offset) AS stored_offset FROM landed_events GROUP BY ALL
) USING (kafka_partition)
GROUP BY kafka_partition, stored_offset
