-- uses: gold_features
SELECT product_name, destination_city, date_trunc('month', transaction_date)::DATE AS month_start,
       count(*) AS day_count,
       min(total_inventory / moving_avg_7) AS min_cover,
       median(total_inventory / moving_avg_7) AS median_cover,
       max(total_inventory / moving_avg_7) AS max_cover
FROM gold_features
WHERE transaction_date IS NOT NULL AND product_name IS NOT NULL AND destination_city IS NOT NULL
  AND total_inventory >= 0 AND moving_avg_7 > 0
GROUP BY ALL
