SELECT date_trunc('hour', event_timestamp) AS hour_start, event_type,
       count(*) FILTER (NOT is_late) AS on_time_events,
       count(*) FILTER (is_late) AS late_events,
       coalesce(sum(total_value) FILTER (NOT is_late), 0)::DECIMAL(28, 2) AS on_time_value
FROM (
    SELECT *, appended_at > event_timestamp + INTERVAL 24 HOURS AS is_late
    FROM first_valid_messages
    WHERE event_timestamp IS NOT NULL
)
GROUP BY ALL
