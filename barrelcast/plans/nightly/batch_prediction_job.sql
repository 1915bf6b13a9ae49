-- uses: champion_predictions
SELECT feature_uid, transaction_date, product_name, destination_city, total_demand, predicted_demand
FROM champion_predictions
WHERE split_name = 'testing'
