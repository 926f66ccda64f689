SELECT model, column_name, row_id
FROM required_values
WHERE is_missing
