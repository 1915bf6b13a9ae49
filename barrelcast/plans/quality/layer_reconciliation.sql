-- uses: silver_dedup, gold_daily_totals, feature_table_create
WITH layers AS (
    SELECT 'raw' AS layer, transaction_date, demand_quantity AS demand FROM demand_transactions
    UNION ALL SELECT 'silver', transaction_date, demand_quantity FROM silver_dedup
    UNION ALL SELECT 'gold', transaction_date, total_demand FROM gold_daily_totals
    UNION ALL SELECT 'feature', transaction_date, NULL FROM feature_table_create
),
exact AS (SELECT * REPLACE (demand::VARCHAR::DECIMAL(28, 10) AS demand) FROM layers)
SELECT date_trunc('month', transaction_date)::DATE AS month_start,
       count(*) FILTER (layer = 'raw') AS raw_rows,
       coalesce(sum(demand) FILTER (layer = 'raw'), 0)::VARCHAR::DOUBLE AS raw_demand,
       count(*) FILTER (layer = 'silver') AS silver_rows,
       coalesce(sum(demand) FILTER (layer = 'silver'), 0)::VARCHAR::DOUBLE AS silver_demand,
       count(*) FILTER (layer = 'gold') AS gold_rows,
       coalesce(sum(demand) FILTER (layer = 'gold'), 0)::VARCHAR::DOUBLE AS gold_demand,
       count(*) FILTER (layer = 'feature') AS feature_rows
FROM exact
GROUP BY ALL
