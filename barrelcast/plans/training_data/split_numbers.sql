-- One row per row of the time split and non-null number in it.
-- uses: time_split
SELECT row_no, split_name, column_name, value
FROM (SELECT row_number() OVER (ORDER BY feature_uid, total_demand, split_name) AS row_no, split_name,
             total_demand, avg_unit_price, total_inventory::DOUBLE AS total_inventory,
             day_of_week::DOUBLE AS day_of_week, month::DOUBLE AS month, demand_lag_1, demand_lag_7, moving_avg_7
      FROM time_split)
UNPIVOT (value FOR column_name IN (
    total_demand, avg_unit_price, total_inventory, day_of_week, month, demand_lag_1, demand_lag_7, moving_avg_7))
