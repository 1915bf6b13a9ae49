-- uses: split_numbers
WITH inputs AS (
    SELECT unnest(['avg_unit_price', 'total_inventory', 'day_of_week', 'month',
                   'demand_lag_1', 'demand_lag_7', 'moving_avg_7']) AS column_name
),
sorted AS (
    SELECT column_name, list(value ORDER BY value) FILTER (split_name = 'training') AS ascending,
           count(*) FILTER (split_name = 'training') AS training_rows,
           count(*) FILTER (split_name = 'testing') AS testing_rows
    FROM inputs LEFT JOIN split_numbers USING (column_name)
    GROUP BY ALL
),
cuts AS (
    SELECT * EXCLUDE (ascending),
           list_distinct(list_transform(range(1, 10), lambda j: ascending[(training_rows * j + 9) // 10])) AS edges
    FROM sorted
),
binned AS (
    SELECT column_name, split_name, len(list_filter(edges, lambda edge: edge < value)) AS bin
    FROM split_numbers JOIN cuts USING (column_name)
),
shares AS (
    SELECT column_name, bin, training_rows, testing_rows, bin_count,
           (count(*) FILTER (split_name = 'training') + 0.5) / (training_rows + 0.5 * bin_count) AS training_share,
           (count(*) FILTER (split_name = 'testing') + 0.5) / (testing_rows + 0.5 * bin_count) AS testing_share
    FROM (SELECT *, len(edges) + 1 AS bin_count, unnest(range(len(edges) + 1)) AS bin FROM cuts)
    LEFT JOIN binned USING (column_name, bin)
    GROUP BY column_name, bin, training_rows, testing_rows, bin_count
)
SELECT column_name AS input_name, training_rows, testing_rows, bin_count::INTEGER AS bin_count,
       CASE WHEN training_rows > 0 AND testing_rows > 0
            THEN sum((testing_share - training_share) * ln(testing_share / training_share)) END AS psi
FROM shares
GROUP BY column_name, training_rows, testing_rows, bin_count
