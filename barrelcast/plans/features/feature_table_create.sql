-- uses: keyed_gold_features
SELECT * EXCLUDE (total_demand, rows_with_key)
FROM keyed_gold_features
WHERE feature_uid IS NOT NULL AND rows_with_key = 1
