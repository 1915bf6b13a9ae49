-- uses: known_on_last_night as demand_transactions, silver_dedup
WITH known AS (
    SELECT *, night - transaction_date AS age,
           greatest((arrival + INTERVAL '5:30:00')::DATE - transaction_date, 0) AS wait
    FROM silver_dedup
    JOIN (SELECT transaction_id, night, min(ingestion_timestamp) AS arrival FROM known_on_last_night GROUP BY ALL)
    USING (transaction_id)
    WHERE transaction_date <= night
),
-- A pool is one product, or all of them if the list is empty.
pools AS (
    SELECT pool, age, wait, count(*) AS n FROM (SELECT *, unnest([[product_name], []]) AS pool FROM known) GROUP BY ALL
),
steps AS (
    SELECT pool, step, 1 - sum(n) FILTER (wait = step)
                           / greatest(sum(n) FILTER (step BETWEEN wait AND age), sum(n) / 10) AS came_earlier
    FROM pools JOIN (SELECT DISTINCT pool, wait AS step FROM pools) USING (pool)
    GROUP BY pool, step
    HAVING max(age) >= 28
),
shares AS (
    SELECT pool, age, product(if(step > age, came_earlier, 1)) AS share
    FROM (SELECT *, unnest(range(28)) AS age FROM steps)
    GROUP BY ALL
),
demands AS (
    SELECT [product_name] AS pool, age,
           coalesce(sum(demand_quantity::VARCHAR::DECIMAL(28, 10)), 0)::VARCHAR::DOUBLE AS demand
    FROM known
    GROUP BY ALL
),
open_days AS (
    SELECT night - age::INTEGER AS transaction_date, pool[1] AS product_name,
           coalesce(share, pooled_share) AS completeness, demand
    FROM (SELECT *, unnest(range(28)) AS age FROM (SELECT DISTINCT [product_name] AS pool, night FROM known))
    LEFT JOIN shares USING (pool, age)
    LEFT JOIN demands USING (pool, age)
    LEFT JOIN (SELECT age, share AS pooled_share FROM shares WHERE len(pool) = 0) USING (age)
)
SELECT transaction_date, product_name, completeness, coalesce(demand, 0) AS known_demand,
       CASE WHEN demand IS NOT NULL THEN demand / nullif(completeness, 0)
            ELSE (1 - completeness) * sum(coalesce(demand, 0)) OVER same / nullif(sum(completeness) OVER same, 0)
       END AS expected_demand
FROM open_days
WINDOW same AS (PARTITION BY product_name)
