-- uses: observed_days
WITH pairs AS (
    SELECT own.transaction_date, own.product_name, own.destination_city, own.total_demand,
           own.transaction_date - past.transaction_date AS days_ago, past.total_demand AS past_demand
    FROM observed_days AS own
    JOIN observed_days AS past
      ON past.product_name = own.product_name AND past.destination_city = own.destination_city
     AND past.transaction_date BETWEEN own.transaction_date - 7 AND own.transaction_date
)
SELECT transaction_date, product_name, destination_city, total_demand,
       max(past_demand) FILTER (days_ago = 1) AS demand_1_day_ago,
       max(past_demand) FILTER (days_ago = 7) AS demand_7_days_ago,
       (count(*) FILTER (days_ago < 7))::INTEGER AS days_present,
       round(sum(round(past_demand * 100)) FILTER (days_ago < 7) / days_present) / 100 AS avg_7_days
FROM pairs
GROUP BY transaction_date, product_name, destination_city, total_demand
