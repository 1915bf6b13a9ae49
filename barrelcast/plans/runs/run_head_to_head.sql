-- uses: scored_forecasts
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_rows,
       avg(abs(a.error)) AS mae_a, avg(abs(b.error)) AS mae_b,
       count(*) FILTER (abs(a.error) < abs(b.error)) AS wins_a,
       count(*) FILTER (abs(b.error) < abs(a.error)) AS wins_b
FROM scored_forecasts AS a JOIN scored_forecasts AS b ON a.feature_uid = b.feature_uid AND a.run_id < b.run_id
GROUP BY ALL
