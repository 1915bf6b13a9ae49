-- uses: champion_predictions, batch_prediction_job
WITH errors AS (
    SELECT product_name, destination_city, abs(predicted_demand - total_demand) AS error
    FROM champion_predictions
    WHERE split_name = 'validation' AND error IS NOT NULL
),
per_series AS (
    SELECT product_name, destination_city, list(error ORDER BY error)[ceil(9 * (count(*) + 1) / 10)::BIGINT] AS width
    FROM errors GROUP BY ALL
),
overall AS (SELECT list(error ORDER BY error)[ceil(9 * (count(*) + 1) / 10)::BIGINT] AS width FROM errors),
widened AS (
    SELECT batch_prediction_job.*,
           coalesce(width, (SELECT width FROM overall)) AS half_width,
           if(width IS NULL, 'overall', 'series') AS width_source
    FROM batch_prediction_job LEFT JOIN per_series USING (product_name, destination_city)
)
SELECT *, abs(predicted_demand - total_demand) <= half_width AS is_covered FROM widened
