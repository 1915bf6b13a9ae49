-- uses: csv_records, csv_fields
WITH judged AS (
    SELECT file_name, line_no,
           CASE WHEN NOT is_accepted THEN 'missing_column'
                WHEN NOT fits_header THEN 'field_count'
                WHEN bool_or(column_name = 'transaction_date' AND as_date IS NULL) THEN 'bad_date'
                WHEN bool_or(column_name IN ('demand_quantity', 'unit_price_usd') AND as_double IS NULL
                             OR column_name = 'available_inventory' AND as_int IS NULL) THEN 'bad_number'
           END AS reason,
           line_text
    FROM csv_records LEFT JOIN csv_fields USING (file_name, line_no)
    GROUP BY file_name, line_no, line_text, is_accepted, fits_header
)
SELECT * FROM judged WHERE reason IS NOT NULL
