-- uses: feature_table_create
SELECT * FROM feature_table_create WHERE transaction_date BETWEEN DATE '2023-07-15' AND DATE '2023-08-15'
UNION ALL BY NAME
SELECT * FROM stored_features WHERE transaction_date NOT BETWEEN DATE '2023-07-15' AND DATE '2023-08-15'
