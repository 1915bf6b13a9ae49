-- uses: champion_predictions
SELECT feature_uid, predicted_demand, base_value,
       from_price, from_inventory, from_calendar, from_lags, from_moving_avg, from_names
FROM champion_predictions
WHERE split_name = 'testing'
