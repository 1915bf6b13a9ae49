-- Silver as it was before the batch that arrived from 2024-12-01 on.
SELECT transaction_id, transaction_date, product_name, destination_city,
       demand_quantity, unit_price_usd, available_inventory
FROM demand_transactions
WHERE ingestion_timestamp IS NULL OR ingestion_timestamp < TIMESTAMP '2024-12-01'
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_date NULLS FIRST, product_name NULLS FIRST, destination_city NULLS FIRST,
             demand_quantity NULLS FIRST, unit_price_usd NULLS FIRST, available_inventory NULLS FIRST) = 1
