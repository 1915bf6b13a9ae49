-- uses: scored_forecasts
SELECT run_id, product_name, destination_city, count(*) AS scored_rows, avg(abs(error)) AS mae,
       sum(greatest(error, 0)) AS over_forecast, sum(greatest(-error, 0)) AS under_forecast,
       sum(abs(error)) / nullif(sum(abs(total_demand)), 0) AS wape,
       row_number() OVER (PARTITION BY run_id ORDER BY sum(abs(error)::VARCHAR::DECIMAL(38, 18)) DESC,
                          product_name NULLS FIRST, destination_city NULLS FIRST) AS error_rank
FROM scored_forecasts
GROUP BY run_id, product_name, destination_city
