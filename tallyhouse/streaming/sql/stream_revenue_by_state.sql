SELECT event_timestamp::DATE AS event_date, customer_state, count(*) AS placed_events,
       coalesce(sum(total_value), 0)::DECIMAL(28, 2) AS revenue
FROM first_valid_messages
LEFT JOIN dim_customers ON customer_sk = customer_id
WHERE event_type = 'order_placed' AND event_timestamp IS NOT NULL
GROUP BY ALL
