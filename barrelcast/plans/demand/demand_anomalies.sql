-- uses: observed_days
SELECT transaction_date, product_name, destination_city, total_demand,
       avg(total_demand) OVER baseline AS baseline_mean,
       stddev_samp(total_demand) OVER baseline AS baseline_std,
       (total_demand - baseline_mean) / nullif(baseline_std, 0) AS z_score
FROM observed_days
WINDOW baseline AS (PARTITION BY product_name, destination_city ORDER BY transaction_date
                    ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline >= 7 AND count(DISTINCT total_demand) OVER baseline > 1 AND abs(z_score) > 3
