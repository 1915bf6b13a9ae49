-- uses: gold_daily_totals, gold_features
WITH stored(table_name, records, column_count) AS (
    SELECT 'gold_daily_totals', count(*), 6 FROM gold_daily_totals
    UNION ALL SELECT 'gold_features', count(*), 11 FROM gold_features
    UNION ALL SELECT 'label_table', NULL, NULL
)
SELECT table_name, 'exists' AS check_name, if(records IS NULL, NULL, 1)::BIGINT AS observed,
       records IS NOT NULL AS passed FROM stored
UNION ALL SELECT table_name, 'has_records', records, coalesce(records > 0, false) FROM stored
UNION ALL SELECT table_name, 'unique_column_names', column_count, records IS NOT NULL FROM stored
UNION ALL SELECT table_name, 'required_columns', if(records IS NULL, NULL, 0), records IS NOT NULL FROM stored
