-- Each token is a field with the comma or line end after it.
WITH tokens AS (
    SELECT file_id, run_date, table_name, unnest(found) AS token,
           generate_subscripts(found, 1) AS position
    FROM (
        SELECT *, regexp_extract_all(file_text || if(suffix(file_text, chr(10)), '', chr(10)),
                                     '("[^"]*"|[^",\n])*[,\n]') AS found
        FROM delivered_csv_files
    )
), fields AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS field,
           count(*) FILTER (suffix(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY position
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record
    FROM tokens
)
SELECT run_date, table_name,
       list(if(prefix(field, '"'), replace(field[2:-2], '""', '"'), nullif(field, ''))
            ORDER BY position) AS field_values
FROM fields
WHERE record > 0
GROUP BY run_date, table_name, file_id, record
