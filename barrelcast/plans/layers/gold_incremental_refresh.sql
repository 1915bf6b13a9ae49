-- uses: gold_features, features_before_batch
WITH differing AS (
    SELECT *, true AS is_new FROM (FROM gold_features EXCEPT FROM features_before_batch)
    UNION ALL
    SELECT *, false AS is_new FROM (FROM features_before_batch EXCEPT FROM gold_features)
),
paired AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_date, product_name, destination_city) = 2 AS on_both_sides
    FROM differing
)
SELECT * EXCLUDE (is_new, on_both_sides),
       CASE WHEN on_both_sides THEN 'updated' WHEN is_new THEN 'inserted' ELSE 'deleted' END AS change_kind
FROM paired
WHERE is_new OR NOT on_both_sides
