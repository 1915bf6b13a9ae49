-- Every line of the delivery, split into its fields.
SELECT file_name, line_no, line_text,
       list_transform(
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
       ) AS fields
FROM demand_csv_lines
