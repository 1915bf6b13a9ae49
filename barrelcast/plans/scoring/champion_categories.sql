-- The champion's saved encoder.
-- uses: champion_run
SELECT source_column, category, input_index FROM encoder_categories SEMI JOIN champion_run USING (run_id)
