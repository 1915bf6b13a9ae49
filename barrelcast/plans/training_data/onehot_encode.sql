-- uses: time_split, onehot_vocabulary
SELECT feature_uid, split_name, total_demand, avg_unit_price, total_inventory, day_of_week, month,
       demand_lag_1, demand_lag_7, moving_avg_7,
       product.input_index AS product_input, city.input_index AS city_input,
       (SELECT 7 + count(*) FROM onehot_vocabulary)::INTEGER AS input_count
FROM time_split
LEFT JOIN onehot_vocabulary AS product ON product.source_column = 'product_name' AND product.category = product_name
LEFT JOIN onehot_vocabulary AS city ON city.source_column = 'destination_city' AND city.category = destination_city
