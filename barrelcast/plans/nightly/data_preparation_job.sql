-- The feature merge, with the records of the CSV delivery standing in for the typed extract.
-- uses: bronze_csv_ingest as demand_transactions, feature_merge_upsert
SELECT * EXCLUDE (change_kind) FROM feature_merge_upsert
