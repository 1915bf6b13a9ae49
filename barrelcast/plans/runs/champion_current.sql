-- uses: promotions
SELECT model_name,
       arg_max_null(champion_version, step) AS champion_version,
       arg_max_null(run_id, step) FILTER (promoted) AS champion_run_id,
       arg_max_null(champion_mae, step) AS champion_mae,
       arg_max_null(validation_r2, step) FILTER (promoted) AS champion_r2,
       arg_max_null(challenger_version, step) AS challenger_version,
       count(*) FILTER (promoted) AS promotions
FROM promotions
GROUP BY model_name
