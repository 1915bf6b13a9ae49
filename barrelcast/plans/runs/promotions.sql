-- Each model's versions replayed one after the other, with the state after each.
WITH RECURSIVE versions AS MATERIALIZED (
    SELECT run_id, model_name, model_version, validation_mae, validation_r2,
           coalesce(validation_r2 >= 0.9::DOUBLE, false) AS passed_gate,
           row_number() OVER (PARTITION BY model_name ORDER BY model_version, run_id) AS step
    FROM model_runs WHERE model_version IS NOT NULL
),
replay AS (
    SELECT *, true AS promoted, model_version AS champion_version, NULL::BIGINT AS challenger_version,
           validation_mae AS champion_mae
    FROM versions WHERE step = 1
    UNION ALL
    SELECT next.*, coalesce(next.passed_gate AND next.validation_mae < replay.champion_mae, false) AS wins,
           if(wins, next.model_version, replay.champion_version),
           if(wins, replay.champion_version, next.model_version),
           if(wins, next.validation_mae, replay.champion_mae)
    FROM replay JOIN versions AS next ON next.model_name = replay.model_name AND next.step = replay.step + 1
)
SELECT * FROM replay
