SELECT event_type, count(*) AS total,
       coalesce(sum(total_value), 0)::DECIMAL(28, 2) AS total_value,
       max(event_timestamp) AS latest_event_at
FROM first_valid_messages
GROUP BY event_type
