SELECT transaction_id, transaction_date, product_name, destination_city,
       demand_quantity, unit_price_usd, available_inventory
FROM (SELECT *, coalesce(upper(trim(operation_type, ' ')) = 'DELETE', false) AS is_delete FROM demand_transactions)
WHERE transaction_id IS NOT NULL
QUALIFY NOT is_delete AND row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, is_delete DESC,
             transaction_date NULLS FIRST, product_name NULLS FIRST, destination_city NULLS FIRST,
             demand_quantity NULLS FIRST, unit_price_usd NULLS FIRST, available_inventory NULLS FIRST) = 1
