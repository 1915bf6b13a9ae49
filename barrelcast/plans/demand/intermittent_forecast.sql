-- Smoothing at a fixed rate is a weighted sum in which each older value counts nine tenths of the next.
-- uses: observed_days
WITH events AS (
    SELECT product_name, destination_city, total_demand,
           transaction_date - lag(transaction_date) OVER series AS gap,
           pow(0.9, count(*) OVER (PARTITION BY product_name, destination_city) - row_number() OVER series)
               * if(row_number() OVER series = 1, 1, 0.1) AS weight
    FROM observed_days
    WHERE total_demand > 0
    WINDOW series AS (PARTITION BY product_name, destination_city ORDER BY transaction_date)
)
SELECT product_name, destination_city, count(*) AS demand_days,
       sum(weight * total_demand) AS smoothed_size,
       sum(weight * coalesce(gap, 1)) AS smoothed_interval,
       smoothed_size / smoothed_interval AS daily_rate
FROM events
GROUP BY product_name, destination_city
