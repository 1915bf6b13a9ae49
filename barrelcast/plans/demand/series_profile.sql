-- uses: observed_days
WITH events AS (
    SELECT *, transaction_date - lag(transaction_date)
                  OVER (PARTITION BY product_name, destination_city ORDER BY transaction_date) AS gap
    FROM observed_days WHERE total_demand > 0
),
profiles AS (
    SELECT product_name, destination_city,
           min(transaction_date) AS first_date, max(transaction_date) AS last_date, count(*) AS demand_days,
           sum(gap) / count(gap) AS mean_interval, max(gap)::INTEGER AS longest_interval,
           if(count(*) > 1, var_pop(total_demand) / pow(avg(total_demand), 2), NULL) AS cv_squared
    FROM events
    GROUP BY ALL
)
SELECT *, CASE WHEN demand_days = 1 THEN 'single'
               WHEN mean_interval >= 1.32 THEN if(cv_squared >= 0.49, 'lumpy', 'intermittent')
               ELSE if(cv_squared >= 0.49, 'erratic', 'smooth') END AS pattern
FROM profiles
