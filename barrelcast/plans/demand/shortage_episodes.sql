-- uses: observed_days
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_name, destination_city ORDER BY transaction_date DESC) AS age
    FROM observed_days
),
short AS (
    SELECT *, age - row_number() OVER (PARTITION BY product_name, destination_city ORDER BY age) AS episode
    FROM numbered WHERE total_inventory < total_demand
)
SELECT product_name, destination_city,
       min(transaction_date) AS start_date, max(transaction_date) AS end_date, count(*) AS short_days,
       sum(total_demand - total_inventory) AS shortfall, min(age) = 1 AS is_open
FROM short
GROUP BY product_name, destination_city, episode
