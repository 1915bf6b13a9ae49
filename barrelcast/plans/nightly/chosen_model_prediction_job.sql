-- uses: time_split, champion_history, champion_current, forest_predictions
WITH choices AS (
    SELECT 'alias' AS chosen_by,
           (SELECT challenger_version FROM champion_current WHERE model_name = 'demand_forest') AS model_version
    UNION ALL
    SELECT 'version', (SELECT model_version FROM champion_history WHERE model_name = 'demand_forest' AND promoted
                       ORDER BY model_version DESC LIMIT 1 OFFSET 1)
),
chosen AS (
    SELECT chosen_by, model_version, max(run_id) AS run_id
    FROM choices LEFT JOIN (FROM model_runs WHERE model_name = 'demand_forest') USING (model_version)
    GROUP BY ALL
),
testing AS (
    SELECT unnest((SELECT list(chosen) FROM chosen), recursive := true), * FROM time_split WHERE split_name = 'testing'
)
SELECT chosen_by, model_version, testing.run_id, feature_uid, transaction_date, product_name, destination_city,
       total_demand, predicted_demand
FROM testing
LEFT JOIN forest_predictions AS predicted
  ON predicted.run_id = testing.run_id
 AND matched_uid IS NOT DISTINCT FROM if(transaction_date IS NULL, NULL, feature_uid)
