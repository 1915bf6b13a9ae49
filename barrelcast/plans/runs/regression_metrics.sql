-- uses: scored_forecasts
SELECT run_id, count(*) AS scored_rows, avg(abs(error)) AS mae, avg(error * error) AS mse, sqrt(mse) AS rmse,
       CASE WHEN count(DISTINCT total_demand) > 1 THEN 1 - mse / var_pop(total_demand) END AS r2,
       CASE WHEN count(DISTINCT predicted_demand) > 1 THEN 1 - mse / var_pop(predicted_demand) END AS r2_swapped
FROM scored_forecasts
GROUP BY run_id
