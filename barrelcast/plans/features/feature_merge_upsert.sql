-- uses: feature_table_create
SELECT *, if(feature_uid IN (SELECT feature_uid FROM stored_features), 'updated', 'inserted') AS change_kind
FROM feature_table_create
UNION ALL BY NAME
SELECT *, 'kept' AS change_kind FROM stored_features ANTI JOIN feature_table_create USING (feature_uid)
