-- Each series' last row, and its last seven demands with the newest first.
-- uses: observed_days
SELECT product_name, destination_city,
       (SELECT max(transaction_date) + 1 FROM observed_days) AS forecast_date,
       max(transaction_date) AS last_date,
       arg_max_null(avg_unit_price, transaction_date) AS avg_unit_price,
       arg_max_null(total_inventory, transaction_date) AS total_inventory,
       list(total_demand ORDER BY transaction_date DESC)[:7] AS recent
FROM observed_days
GROUP BY product_name, destination_city
