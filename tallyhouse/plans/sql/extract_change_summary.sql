WITH loads AS (
    SELECT table_name, run_date, row_count, lag(run_date) OVER days AS previous_run_date,
           lag(row_count, 1, 0) OVER days AS previous_row_count
    FROM raw_extract_load
    WHERE status = 'loaded'
    WINDOW days AS (PARTITION BY table_name ORDER BY run_date)
), kept AS (
    SELECT table_name, run_date, field_values FROM delivered_records
    INTERSECT ALL
    SELECT l.table_name, l.run_date, field_values
    FROM loads l
    JOIN delivered_records r ON r.table_name = l.table_name AND r.run_date = l.previous_run_date
)
SELECT table_name, run_date, previous_run_date,
       row_count - count(field_values) AS added_rows,
       previous_row_count - count(field_values) AS removed_rows,
       count(field_values) AS unchanged_rows
FROM loads
LEFT JOIN kept USING (table_name, run_date)
GROUP BY table_name, run_date, previous_run_date, row_count, previous_row_count
