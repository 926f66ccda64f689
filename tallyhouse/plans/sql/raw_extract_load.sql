WITH widths(table_name, width) AS (
    VALUES ('raw_orders', 8), ('raw_customers', 5), ('raw_order_items', 7),
           ('raw_order_payments', 5), ('raw_order_reviews', 7), ('raw_products', 9),
           ('raw_sellers', 4), ('raw_geolocation', 5), ('raw_category_translation', 2)
), loads AS (
    SELECT run_date, table_name, count(*) AS files, bool_or(ends_in_quotes) AS is_cut
    FROM delivered_csv_files
    GROUP BY ALL
), shapes AS (
    SELECT run_date, table_name, count(*) AS records,
           min(len(field_values)) AS fewest, max(len(field_values)) AS most
    FROM delivered_records
    GROUP BY ALL
)
SELECT run_date, table_name, files,
       CASE WHEN width IS NULL THEN 'unknown_table'
            WHEN is_cut OR fewest != width OR most != width THEN 'malformed'
            WHEN records IS NULL THEN 'empty'
            ELSE 'loaded' END AS status,
       if(status = 'loaded', records, 0) AS row_count
FROM loads
LEFT JOIN widths USING (table_name)
LEFT JOIN shapes USING (run_date, table_name)
