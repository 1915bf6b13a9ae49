SELECT model_name, n_estimators, max_depth, min_samples_split, min_samples_leaf,
       count(*) AS run_count, count(*) FILTER (validation_r2 >= 0.9::DOUBLE) AS gate_passes,
       avg(validation_mae) AS mean_mae, min(validation_mae) AS best_mae,
       first(run_id ORDER BY validation_mae, started_at, run_id) AS best_run_id
FROM model_runs
WHERE run_status = 'FINISHED' AND validation_mae IS NOT NULL
GROUP BY ALL
