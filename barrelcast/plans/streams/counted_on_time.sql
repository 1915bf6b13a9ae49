-- The records that count for a closed day: on time, and without a preferred copy in the 14 days up to it.
-- The id gets the date appended, because copies further apart than that each count.
-- The clock ends where the steps of up to three days from the last of three batches' median arrival end.
WITH arrivals AS (
    SELECT ingestion_timestamp::DATE AS day FROM main.demand_transactions WHERE day IS NOT NULL
),
clock AS (
    SELECT min(day) AS today
    FROM (SELECT day FROM arrivals QUALIFY coalesce(lead(day) OVER (ORDER BY day) - day > 3, true))
    WHERE day >= (SELECT quantile_disc(day, 5 / 6) FROM arrivals)
),
per_day AS (
    SELECT * FROM main.demand_transactions
    WHERE coalesce(ingestion_timestamp::DATE, transaction_date) <= transaction_date + 7
      AND transaction_date <= (SELECT today - 8 FROM clock)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, transaction_date
        ORDER BY product_name NULLS FIRST, destination_city NULLS FIRST,
                 demand_quantity NULLS FIRST, unit_price_usd NULLS FIRST, available_inventory NULLS FIRST) = 1
)
SELECT * REPLACE (row(transaction_id, transaction_date)::VARCHAR AS transaction_id)
FROM per_day AS own
WHERE NOT EXISTS (
    FROM per_day AS earlier
    WHERE earlier.transaction_id IS NOT DISTINCT FROM own.transaction_id
      AND own.transaction_date - earlier.transaction_date BETWEEN 1 AND 14)
