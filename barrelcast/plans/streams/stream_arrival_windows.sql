SELECT ingestion_timestamp::DATE AS arrival_date, hour(ingestion_timestamp)::INTEGER AS arrival_hour, source_system,
       count(*) AS row_count,
       count(*) FILTER (transaction_date < ingestion_timestamp::DATE - 1) AS late_rows,
       count(*) FILTER (transaction_id IS NULL OR transaction_date IS NULL
                        OR product_name IS NULL OR destination_city IS NULL) AS keyless_rows
FROM demand_transactions
WHERE ingestion_timestamp IS NOT NULL
GROUP BY ALL
