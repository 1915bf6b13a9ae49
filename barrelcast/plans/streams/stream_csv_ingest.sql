-- uses: bronze_csv_ingest
SELECT * FROM bronze_csv_ingest
