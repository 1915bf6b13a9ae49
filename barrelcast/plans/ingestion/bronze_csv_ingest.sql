-- uses: csv_records, csv_fields
SELECT file_name,
       max(text) FILTER (column_name = 'transaction_id') AS transaction_id,
       max(as_date) FILTER (column_name = 'transaction_date') AS transaction_date,
       max(text) FILTER (column_name = 'product_name') AS product_name,
       max(text) FILTER (column_name = 'destination_city') AS destination_city,
       max(as_double) FILTER (column_name = 'demand_quantity') AS demand_quantity,
       max(as_double) FILTER (column_name = 'unit_price_usd') AS unit_price_usd,
       max(as_int) FILTER (column_name = 'available_inventory') AS available_inventory,
       max(text) FILTER (column_name = 'remarks') AS remarks
FROM csv_records LEFT JOIN csv_fields USING (file_name, line_no)
WHERE is_accepted
GROUP BY file_name, line_no
