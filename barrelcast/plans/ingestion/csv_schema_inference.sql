-- uses: csv_lines, csv_fields
WITH names AS (
    SELECT file_name, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS column_no
    FROM csv_lines WHERE line_no = 1
)
SELECT file_name, column_no::INTEGER AS column_no, column_name,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN count(as_int) = count(text) THEN 'int'
            WHEN count(as_bigint) = count(text) THEN 'bigint'
            WHEN bool_and(is_decimal) THEN 'double'
            WHEN count(as_date) = count(text) THEN if(bool_or(has_time), 'timestamp', 'date')
            ELSE 'string' END AS inferred_type,
       count(text) AS filled_fields
FROM names LEFT JOIN csv_fields USING (file_name, column_no, column_name)
GROUP BY ALL
