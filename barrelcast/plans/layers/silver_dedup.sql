SELECT transaction_id, transaction_date, product_name, destination_city,
       demand_quantity, unit_price_usd, available_inventory
FROM demand_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_date NULLS FIRST, product_name NULLS FIRST, destination_city NULLS FIRST,
             demand_quantity NULLS FIRST, unit_price_usd NULLS FIRST, available_inventory NULLS FIRST) = 1
