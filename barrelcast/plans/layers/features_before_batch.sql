-- uses: totals_before_batch
SELECT *,
       (dayofweek(transaction_date) + 1)::INTEGER AS day_of_week,
       month(transaction_date)::INTEGER AS month,
       lag(total_demand, 1) OVER series AS demand_lag_1,
       lag(total_demand, 7) OVER series AS demand_lag_7,
       round(sum(round(total_demand * 100)) OVER week / count(total_demand) OVER week) / 100 AS moving_avg_7
FROM totals_before_batch
WINDOW series AS (PARTITION BY product_name, destination_city ORDER BY transaction_date NULLS FIRST),
       week AS (series ROWS 6 PRECEDING)
