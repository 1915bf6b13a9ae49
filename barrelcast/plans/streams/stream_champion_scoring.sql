-- uses: champion_run, forest_predictions
SELECT feature_uid, transaction_date, product_name, destination_city,
       (SELECT run_id FROM champion_run) AS run_id, predicted_demand
FROM stored_features
LEFT JOIN (FROM forest_predictions SEMI JOIN champion_run USING (run_id)) ON matched_uid = feature_uid
