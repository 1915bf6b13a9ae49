-- uses: observed_days
SELECT transaction_date, product_name, destination_city, total_demand,
       avg(total_demand) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prior_avg_7,
       avg(total_demand) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS prior_avg_28,
       avg(total_demand) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_avg_all,
       avg(total_demand) OVER (weekday ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_weekday_avg,
       max(total_demand) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS prior_max_28
FROM observed_days
WINDOW series AS (PARTITION BY product_name, destination_city ORDER BY transaction_date),
       weekday AS (PARTITION BY product_name, destination_city, dayofweek(transaction_date) ORDER BY transaction_date)
