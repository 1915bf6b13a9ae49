SELECT product_name, destination_city, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM demand_transactions
WHERE product_name IS NOT NULL AND destination_city IS NOT NULL
GROUP BY product_name, destination_city
QUALIFY estimated_rows * 100 >= total_rows
