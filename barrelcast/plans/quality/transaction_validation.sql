WITH checked AS (
    SELECT source_system,
           coalesce(trim(transaction_id, ' '), '') = '' AS missing_id,
           transaction_date IS NULL AS missing_date,
           coalesce(trim(product_name, ' '), '') = '' AS missing_product,
           coalesce(trim(destination_city, ' '), '') = '' AS missing_city,
           coalesce(demand_quantity < 0, true) AS bad_quantity,
           coalesce(unit_price_usd <= 0, true) AS bad_price,
           coalesce(available_inventory < 0, true) AS bad_inventory,
           missing_id OR missing_date OR missing_product OR missing_city
               OR bad_quantity OR bad_price OR bad_inventory AS is_quarantined
    FROM demand_transactions
)
SELECT source_system, rule_name,
       count(*) AS checked_rows,
       count(*) FILTER (fails) AS failed_rows,
       count(*) FILTER (is_quarantined) AS quarantined_rows
FROM checked UNPIVOT (fails FOR rule_name IN (
    missing_id, missing_date, missing_product, missing_city, bad_quantity, bad_price, bad_inventory))
GROUP BY ALL
