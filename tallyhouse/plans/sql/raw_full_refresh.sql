SELECT table_name, run_date AS loaded_on, field_values
FROM delivered_records
JOIN (
    SELECT table_name, max(run_date) AS run_date
    FROM raw_extract_load
    WHERE status = 'loaded'
    GROUP BY ALL
) USING (table_name, run_date)
