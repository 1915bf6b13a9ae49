WITH per_key AS (
    SELECT feature_uid, count(*) AS label_rows, min(total_demand) AS total_demand FROM stored_labels GROUP BY ALL
),
problems AS (
    SELECT feature_uid, 'no_label' AS problem FROM stored_features ANTI JOIN per_key USING (feature_uid)
    UNION ALL
    SELECT feature_uid, 'no_features' FROM per_key ANTI JOIN stored_features USING (feature_uid)
    UNION ALL
    SELECT feature_uid, 'repeated_label' FROM per_key WHERE feature_uid IS NOT NULL AND label_rows > 1
    UNION ALL
    SELECT own.feature_uid, 'stale_lag'
    FROM stored_features AS own
    ASOF JOIN stored_features AS previous
      ON own.product_name = previous.product_name AND own.destination_city = previous.destination_city
     AND own.transaction_date > previous.transaction_date
    JOIN per_key ON per_key.feature_uid = previous.feature_uid
    WHERE label_rows = 1 AND total_demand IS DISTINCT FROM own.demand_lag_1
)
SELECT problems.feature_uid, problem, coalesce(label_rows, 0) AS label_rows
FROM problems LEFT JOIN per_key ON per_key.feature_uid IS NOT DISTINCT FROM problems.feature_uid
