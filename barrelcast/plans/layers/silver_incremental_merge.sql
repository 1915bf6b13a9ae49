-- uses: silver_dedup, silver_before_batch
SELECT merged.*,
       CASE WHEN earlier.was_stored IS NULL THEN 'inserted'
            WHEN earlier.whole_row IS DISTINCT FROM merged THEN 'replaced'
            ELSE 'kept' END AS change_kind
FROM silver_dedup AS merged
LEFT JOIN (SELECT transaction_id, held AS whole_row, true AS was_stored FROM silver_before_batch AS held) AS earlier
  ON earlier.transaction_id IS NOT DISTINCT FROM merged.transaction_id
