SELECT event_type, count(*) AS total, (SELECT count(*) FROM landed_events) AS all_events
FROM landed_events
GROUP BY event_type
ORDER BY total DESC
