SELECT p.event_id AS placed_event_id, d.event_id AS delivered_event_id, order_id,
       date_diff('microsecond', p.event_timestamp, d.event_timestamp) / 1e6 / 86400
           AS days_to_deliver
FROM first_valid_messages p
JOIN first_valid_messages d USING (order_id)
WHERE p.event_type = 'order_placed' AND d.event_type = 'order_delivered'
  AND d.event_timestamp BETWEEN p.event_timestamp AND p.event_timestamp + INTERVAL 30 DAYS
