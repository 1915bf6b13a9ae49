-- uses: observed_days
WITH days AS (
    SELECT product_name, destination_city, total_demand,
           dayofweek(transaction_date) + 1 AS day_of_week, month(transaction_date) AS month,
           if(sum(total_demand::DECIMAL(20, 2)) OVER series > 0, avg(total_demand) OVER series, NULL) AS series_mean
    FROM observed_days
    WINDOW series AS (PARTITION BY product_name, destination_city)
)
SELECT product_name, destination_city, season_kind, season_no::INTEGER AS season_no,
       count(*) AS day_count, avg(total_demand) AS mean_demand, avg(total_demand) / max(series_mean) AS seasonal_index
FROM days UNPIVOT (season_no FOR season_kind IN (day_of_week, month))
GROUP BY ALL
