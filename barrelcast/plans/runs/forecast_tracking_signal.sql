-- uses: scored_forecasts
SELECT DISTINCT run_id, transaction_date, product_name, destination_city,
       sum(error) OVER so_far AS summed_error,
       summed_error * count(*) OVER so_far / nullif(sum(abs(error)) OVER so_far, 0) AS tracking_signal,
       coalesce(abs(tracking_signal) > 4, false) AS is_biased
FROM scored_forecasts
WHERE transaction_date IS NOT NULL
WINDOW so_far AS (PARTITION BY run_id, product_name, destination_city ORDER BY transaction_date)
