-- uses: champion_run, champion_categories
SELECT feature_uid, (SELECT run_id FROM champion_run) AS run_id,
       product.input_index AS product_input, city.input_index AS city_input
FROM stored_features
LEFT JOIN champion_categories AS product ON product.source_column = 'product_name' AND product.category = product_name
LEFT JOIN champion_categories AS city ON city.source_column = 'destination_city' AND city.category = destination_city
