-- The mean price is rounded in whole numbers, because dividing decimals would give a double.
-- uses: silver_dedup
WITH sums AS (
    SELECT transaction_date, product_name, destination_city,
           sum(demand_quantity::VARCHAR::DECIMAL(28, 10)) AS demand,
           sum((unit_price_usd::VARCHAR::DECIMAL(22, 10) * 10000000000)::HUGEINT) AS price_units,
           count(unit_price_usd)::HUGEINT * 100000000 AS units_per_mean_cent,
           sum(available_inventory)::BIGINT AS total_inventory
    FROM silver_dedup
    GROUP BY ALL
)
SELECT transaction_date, product_name, destination_city,
       (round(demand, 2) * 100)::BIGINT / 100 AS total_demand,
       (sign(price_units) * ((2 * abs(price_units) + units_per_mean_cent)
                             // nullif(2 * units_per_mean_cent, 0)))::BIGINT / 100 AS avg_unit_price,
       total_inventory
FROM sums
