-- uses: silver_dedup
WITH arrivals AS (
    SELECT transaction_id, min(ingestion_timestamp) AS arrival FROM demand_transactions GROUP BY ALL
),
timed AS (
    SELECT transaction_date, demand_quantity::VARCHAR::DECIMAL(28, 10) AS demand,
           arrival < transaction_date + TIME '18:30:00' AS on_time,
           arrival < (transaction_date + 7) + TIME '18:30:00' AS in_week
    FROM silver_dedup JOIN arrivals USING (transaction_id)
    WHERE transaction_date IS NOT NULL
)
SELECT transaction_date,
       count(*) AS transactions,
       coalesce(sum(demand), 0)::VARCHAR::DOUBLE AS final_demand,
       count(*) FILTER (on_time) AS on_time_transactions,
       coalesce(sum(demand) FILTER (on_time), 0)::VARCHAR::DOUBLE AS on_time_demand,
       coalesce(sum(demand) FILTER (in_week), 0)::VARCHAR::DOUBLE AS week_demand
FROM timed
GROUP BY ALL
