-- uses: silver_dedup
SELECT (SELECT count(*) FROM demand_transactions) AS rows_before,
       (SELECT count(*) FROM silver_dedup) AS rows_after,
       (SELECT count(*) FROM demand_transactions) - (SELECT count(*) FROM silver_dedup) AS rows_removed,
       (SELECT count(*) FROM demand_transactions WHERE transaction_id IS NULL) AS null_id_rows,
       (SELECT count(transaction_id)
        FROM (SELECT transaction_id FROM demand_transactions GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(*) FROM demand_transactions)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM demand_transactions)) AS exact_repeats
