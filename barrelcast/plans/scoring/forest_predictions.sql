-- What every saved forest predicts for every stored feature row, and why.
-- The row with a null key stands for the labels that have no features.
WITH RECURSIVE inputs AS (
    SELECT feature_uid, product_name, destination_city,
           [avg_unit_price, total_inventory, day_of_week, month,
            coalesce(demand_lag_1, 0), coalesce(demand_lag_7, 0), moving_avg_7]::DOUBLE[] AS numbers,
           unnest((SELECT list(DISTINCT run_id) FROM forest_nodes)) AS run_id
    FROM (FROM stored_features UNION ALL BY NAME SELECT NULL AS feature_uid)
),
encoded AS (
    SELECT inputs.run_id, feature_uid, numbers,
           coalesce(product.input_index, -1) AS product_input, coalesce(city.input_index, -1) AS city_input
    FROM inputs
    LEFT JOIN encoder_categories AS product
      ON product.run_id = inputs.run_id AND product.source_column = 'product_name' AND product.category = product_name
    LEFT JOIN encoder_categories AS city
      ON city.run_id = inputs.run_id AND city.source_column = 'destination_city' AND city.category = destination_city
),
steps AS (
    SELECT encoded.*, root.* EXCLUDE (run_id), NULL::INTEGER AS tested, root.node_value AS moved
    FROM encoded JOIN forest_nodes AS root ON root.run_id = encoded.run_id AND root.node_no = 0
    UNION ALL
    SELECT steps.run_id, feature_uid, numbers, product_input, city_input, child.* EXCLUDE (run_id),
           steps.input_index, child.node_value - steps.node_value
    FROM steps
    JOIN forest_nodes AS child
      ON child.run_id = steps.run_id AND child.tree_no = steps.tree_no
     AND child.node_no = if(
         coalesce(if(steps.input_index < 7, numbers[steps.input_index + 1],
                     (steps.input_index IN (product_input, city_input))::INTEGER) <= steps.threshold,
                  steps.missing_left),
         steps.left_node, steps.right_node)
    WHERE steps.left_node <> -1
)
SELECT run_id, feature_uid AS matched_uid, count(*) FILTER (node_no = 0) AS trees,
       avg(node_value) FILTER (left_node = -1) AS predicted_demand,
       avg(node_value) FILTER (node_no = 0) AS base_value,
       sum(if(tested = 0, moved, 0)) / trees AS from_price,
       sum(if(tested = 1, moved, 0)) / trees AS from_inventory,
       sum(if(tested IN (2, 3), moved, 0)) / trees AS from_calendar,
       sum(if(tested IN (4, 5), moved, 0)) / trees AS from_lags,
       sum(if(tested = 6, moved, 0)) / trees AS from_moving_avg,
       sum(if(tested >= 7, moved, 0)) / trees AS from_names
FROM steps
GROUP BY run_id, feature_uid
