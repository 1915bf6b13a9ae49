-- uses: keyed_gold_features
SELECT transaction_date, product_name, destination_city, total_demand, feature_uid,
       if(feature_uid IS NULL, 'null_key', 'shared_key') AS problem,
       if(feature_uid IS NULL, NULL, rows_with_key) AS rows_with_key
FROM keyed_gold_features
WHERE feature_uid IS NULL OR rows_with_key > 1
