-- uses: gold_features
SELECT * FROM gold_features
WHERE transaction_date IS NOT NULL AND product_name IS NOT NULL AND destination_city IS NOT NULL
QUALIFY transaction_date = max(transaction_date) OVER (PARTITION BY product_name, destination_city)
