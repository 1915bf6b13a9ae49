-- uses: series_states
SELECT * EXCLUDE (recent),
       (dayofweek(forecast_date) + 1)::INTEGER AS day_of_week,
       month(forecast_date)::INTEGER AS month,
       recent[1] AS demand_lag_1,
       coalesce(recent[7], 0) AS demand_lag_7,
       list_avg(recent) AS moving_avg_7
FROM series_states
