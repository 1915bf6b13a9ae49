-- uses: scored_forecasts
WITH RECURSIVE days AS (
    SELECT run_id, product_name, destination_city,
           greatest(total_demand, 0) AS demand, greatest(predicted_demand, 0) AS predicted,
           row_number() OVER (
               PARTITION BY run_id, product_name, destination_city ORDER BY transaction_date, feature_uid) AS day_no
    FROM scored_forecasts
    WHERE transaction_date IS NOT NULL AND product_name IS NOT NULL AND destination_city IS NOT NULL
),
steps AS (
    SELECT run_id, product_name, destination_city, unnest([0, 10, 25, 50]) AS margin_pct, 0::BIGINT AS done,
           0::DOUBLE AS ordered, 0::DOUBLE AS missed, 0::DOUBLE AS leftover
    FROM days WHERE day_no = 1
    UNION ALL
    SELECT run_id, product_name, destination_city, margin_pct, day_no,
           stock - leftover, greatest(demand - stock, 0), greatest(stock - demand, 0)
    FROM (SELECT *, greatest(leftover, predicted * (1 + margin_pct / 100)) AS stock
          FROM steps JOIN days USING (run_id, product_name, destination_city)
          WHERE day_no = done + 1)
)
SELECT run_id, product_name, destination_city, margin_pct, count(*) AS day_count,
       sum(ordered) AS ordered_quantity, sum(missed) AS missed_demand,
       avg(leftover) AS mean_leftover, arg_max(leftover, done) AS final_leftover
FROM steps
WHERE done > 0
GROUP BY ALL
