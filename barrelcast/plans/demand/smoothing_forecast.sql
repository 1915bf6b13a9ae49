-- uses: observed_days
WITH RECURSIVE days AS MATERIALIZED (
    SELECT product_name, destination_city, transaction_date, total_demand, isodow(transaction_date) AS weekday,
           row_number() OVER (PARTITION BY product_name, destination_city ORDER BY transaction_date) AS step
    FROM observed_days
),
states AS (
    SELECT product_name, destination_city, transaction_date, step,
           unnest([0.1, 0.3, 0.5, 0.7, 0.9]::DOUBLE[]) AS alpha,
           total_demand AS level, [0, 0, 0, 0, 0, 0, 0]::DOUBLE[] AS offsets, 0::DOUBLE AS squared_error
    FROM days WHERE step = 1
    UNION ALL
    SELECT days.product_name, days.destination_city, days.transaction_date, days.step, alpha,
           level + alpha * (total_demand - level - offsets[weekday]),
           offsets[:weekday - 1] || [offsets[weekday] + 0.1 * (total_demand - level - offsets[weekday])]
               || offsets[weekday + 1:],
           squared_error + pow(total_demand - level - offsets[weekday], 2)
    FROM states
    JOIN days ON days.product_name = states.product_name AND days.destination_city = states.destination_city
             AND days.step = states.step + 1
),
finals AS (
    SELECT * FROM states QUALIFY step = max(step) OVER (PARTITION BY product_name, destination_city)
),
good AS (
    SELECT * FROM finals
    QUALIFY squared_error <= (1 + 1e-9) * min(squared_error) OVER (PARTITION BY product_name, destination_city)
),
chosen AS (
    SELECT * FROM good QUALIFY alpha = min(alpha) OVER (PARTITION BY product_name, destination_city)
)
SELECT product_name, destination_city, forecast_date, alpha, squared_error,
       level + offsets[isodow(forecast_date)] AS forecast_demand
FROM (SELECT *, transaction_date + unnest([1, 2, 3, 4, 5, 6, 7]) AS forecast_date FROM chosen)
