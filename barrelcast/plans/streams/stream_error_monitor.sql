WITH placed AS (
    SELECT run_id, total_demand, predicted_demand - total_demand AS error,
           transaction_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM (SELECT DISTINCT * FROM forecast_log)
    WHERE transaction_date IS NOT NULL AND total_demand IS NOT NULL
)
SELECT run_id, window_start, count(*) AS scored_rows, avg(abs(error)) AS mae,
       CASE WHEN count(DISTINCT total_demand) > 1 THEN 1 - avg(error * error) / var_pop(total_demand) END AS r2,
       coalesce(r2 < 0.9, false) AS below_gate
FROM placed
GROUP BY run_id, window_start
