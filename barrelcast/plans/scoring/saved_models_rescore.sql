-- uses: time_split, champion_run, forest_predictions
WITH scored AS (
    SELECT run_id, total_demand, predicted_demand - total_demand AS error
    FROM time_split
    JOIN forest_predictions ON matched_uid IS NOT DISTINCT FROM if(transaction_date IS NULL, NULL, feature_uid)
    WHERE split_name = 'testing' AND total_demand IS NOT NULL
)
SELECT run_id, run_id IS NOT DISTINCT FROM (SELECT run_id FROM champion_run) AS is_champion,
       count(error) AS scored_rows, avg(abs(error)) AS mae, avg(error * error) AS mse,
       CASE WHEN count(DISTINCT total_demand) > 1 THEN 1 - mse / var_pop(total_demand) END AS r2
FROM (SELECT DISTINCT run_id FROM forest_nodes) LEFT JOIN scored USING (run_id)
GROUP BY run_id
