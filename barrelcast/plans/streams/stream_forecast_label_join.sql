SELECT DISTINCT forecast_id, labels.total_demand AS label_demand, run_id, feature_uid, predicted_demand,
       predicted_demand - labels.total_demand AS forecast_error
FROM forecast_log JOIN stored_labels AS labels USING (feature_uid)
WHERE labels.total_demand IS NOT NULL
