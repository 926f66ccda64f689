SELECT file_id, run_date, replace(file_name[:-5], '_dataset', '') AS table_name, file_text,
       len(string_split(file_text, '"')) % 2 = 0 AS ends_in_quotes
FROM extract_files
WHERE file_name LIKE '%.csv'
