SELECT feature_uid, transaction_date, product_name, destination_city, avg_unit_price, total_inventory,
       day_of_week, month, coalesce(demand_lag_1, 0) AS demand_lag_1, coalesce(demand_lag_7, 0) AS demand_lag_7,
       moving_avg_7, total_demand
FROM stored_labels LEFT JOIN stored_features USING (feature_uid)
