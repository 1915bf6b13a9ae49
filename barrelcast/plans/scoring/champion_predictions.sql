-- Every row of the time split with the champion's prediction and its explanation.
-- uses: time_split, champion_run, forest_predictions
SELECT time_split.*, predicted.* EXCLUDE (run_id, matched_uid, trees)
FROM time_split
LEFT JOIN (FROM forest_predictions SEMI JOIN champion_run USING (run_id)) AS predicted
  ON matched_uid IS NOT DISTINCT FROM if(transaction_date IS NULL, NULL, feature_uid)
