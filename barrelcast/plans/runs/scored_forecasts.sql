-- Each run's latest forecast of each key, if it has a label.
SELECT *, predicted_demand - total_demand AS error
FROM forecast_log
WHERE feature_uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, feature_uid ORDER BY scored_at DESC, forecast_id DESC) = 1
    AND total_demand IS NOT NULL
