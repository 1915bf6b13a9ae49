-- uses: time_split
WITH lines AS (
    SELECT split_name, unnest(['demand_lag_1', 'demand_lag_7', 'moving_avg_7', 'training_mean']) AS predictor
    FROM (VALUES ('validation'), ('testing')) AS splits(split_name)
),
predicted AS (
    SELECT split_name, predictor, total_demand, prediction - total_demand AS error
    FROM (SELECT *, (SELECT avg(total_demand) FROM time_split WHERE split_name = 'training') AS training_mean
          FROM time_split WHERE total_demand IS NOT NULL)
    UNPIVOT (prediction FOR predictor IN (demand_lag_1, demand_lag_7, moving_avg_7, training_mean))
)
SELECT split_name, predictor, count(error) AS scored_rows, avg(abs(error)) AS mae, avg(error * error) AS mse,
       CASE WHEN count(DISTINCT total_demand) > 1 THEN 1 - mse / var_pop(total_demand) END AS r2
FROM lines LEFT JOIN predicted USING (split_name, predictor)
GROUP BY split_name, predictor
