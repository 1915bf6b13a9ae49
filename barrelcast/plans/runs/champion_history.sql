-- uses: promotions
SELECT run_id, model_name, model_version, passed_gate, promoted, champion_version, challenger_version FROM promotions
