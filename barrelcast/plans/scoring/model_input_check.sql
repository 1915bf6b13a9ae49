-- uses: time_split, champion_categories
WITH inputs(input_name, data_type) AS (
    VALUES ('avg_unit_price', 'double'), ('total_inventory', 'bigint'), ('day_of_week', 'int'), ('month', 'int'),
           ('demand_lag_1', 'double'), ('demand_lag_7', 'double'), ('moving_avg_7', 'double'),
           ('product_name', 'string'), ('destination_city', 'string')
),
cells AS (
    SELECT input_name, value, true AS is_cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM time_split WHERE split_name = 'testing')
    UNPIVOT INCLUDE NULLS (value FOR input_name IN (COLUMNS(*)))
)
SELECT input_name, data_type, count(is_cell) AS checked_rows, count(is_cell) - count(value) AS null_rows,
       if(data_type = 'string', count(value) FILTER (category IS NULL), NULL) AS unseen_rows,
       if(data_type = 'string', count(DISTINCT value) FILTER (category IS NULL), NULL) AS unseen_values
FROM inputs
LEFT JOIN cells USING (input_name)
LEFT JOIN champion_categories ON source_column = input_name AND category = value
GROUP BY input_name, data_type
