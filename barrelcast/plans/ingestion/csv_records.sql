-- Every record of every file, with what its file's header says about it.
-- uses: csv_lines
SELECT record.file_name, record.line_no, record.line_text,
       len(record.fields) = len(header.fields) AS fits_header,
       list_has_all(header.fields, ['transaction_id', 'transaction_date', 'product_name', 'destination_city',
                                    'demand_quantity', 'unit_price_usd', 'available_inventory']) AS is_accepted
FROM csv_lines AS record
JOIN csv_lines AS header ON header.file_name = record.file_name AND header.line_no = 1
WHERE record.line_no > 1 AND record.line_text <> ''
