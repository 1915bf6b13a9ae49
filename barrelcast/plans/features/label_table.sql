-- uses: keyed_gold_features
SELECT feature_uid, total_demand FROM keyed_gold_features
