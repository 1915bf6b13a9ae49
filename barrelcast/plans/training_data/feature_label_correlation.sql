-- uses: split_numbers
WITH names AS (
    SELECT unnest(['total_demand', 'avg_unit_price', 'total_inventory', 'day_of_week', 'month',
                   'demand_lag_1', 'demand_lag_7', 'moving_avg_7']) AS name
),
lines AS (SELECT a.name AS column_a, b.name AS column_b FROM names AS a JOIN names AS b ON a.name < b.name),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y
    FROM split_numbers AS a JOIN split_numbers AS b USING (row_no)
    WHERE a.split_name = 'training'
)
SELECT column_a, column_b, count(x) AS pair_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM lines LEFT JOIN pairs USING (column_a, column_b)
GROUP BY ALL
