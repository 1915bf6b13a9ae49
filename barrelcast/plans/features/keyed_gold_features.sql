-- The gold features with their key, and the number of rows that have that key.
-- uses: gold_features
SELECT *, count(*) OVER (PARTITION BY feature_uid) AS rows_with_key
FROM (SELECT strftime(transaction_date, '%Y-%m-%d') || '_' || product_name || '_' || destination_city AS feature_uid, *
      FROM gold_features)
