SELECT transaction_id,
       count(*) AS copies,
       count(DISTINCT row(transaction_date, product_name, destination_city,
                          demand_quantity, unit_price_usd, available_inventory)) AS variants,
       count(DISTINCT row(transaction_date)) AS distinct_dates,
       count(DISTINCT row(product_name, destination_city)) AS distinct_series,
       min(demand_quantity) AS min_quantity,
       max(demand_quantity) AS max_quantity
FROM demand_transactions
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING variants > 1
