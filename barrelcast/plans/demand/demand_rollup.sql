-- uses: silver_dedup
SELECT grouping(month_start, product_name, destination_city)::INTEGER AS rollup_level,
       month_start, product_name, destination_city,
       count(*) AS transactions,
       sum(quantity)::VARCHAR::DOUBLE AS total_demand,
       sum(quantity * price)::VARCHAR::DOUBLE AS revenue_usd
FROM (SELECT date_trunc('month', transaction_date)::DATE AS month_start, product_name, destination_city,
             demand_quantity::VARCHAR::DECIMAL(19, 6) AS quantity, unit_price_usd::VARCHAR::DECIMAL(19, 6) AS price
      FROM silver_dedup)
GROUP BY CUBE (month_start, product_name, destination_city)
HAVING count(*) > 0
