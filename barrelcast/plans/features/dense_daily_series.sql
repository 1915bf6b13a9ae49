-- uses: observed_days
WITH calendar AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE AS transaction_date,
           product_name, destination_city
    FROM observed_days
    GROUP BY product_name, destination_city
)
SELECT transaction_date, product_name, destination_city,
       coalesce(observed_days.total_demand, 0) AS total_demand,
       last_value(avg_unit_price IGNORE NULLS) OVER series AS avg_unit_price,
       last_value(total_inventory IGNORE NULLS) OVER series AS total_inventory,
       observed_days.total_demand IS NULL AS is_filled
FROM calendar LEFT JOIN observed_days USING (transaction_date, product_name, destination_city)
WINDOW series AS (PARTITION BY product_name, destination_city ORDER BY transaction_date)
