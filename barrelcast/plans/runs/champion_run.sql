-- One row: the demand model's champion run, or null.
-- uses: champion_current
SELECT max(champion_run_id) AS run_id FROM champion_current WHERE model_name = 'demand_forest'
