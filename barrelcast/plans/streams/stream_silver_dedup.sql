-- uses: silver_dedup
SELECT silver_dedup.*, copies_seen
FROM silver_dedup
JOIN (SELECT transaction_id AS id, count(*) AS copies_seen FROM demand_transactions GROUP BY ALL)
  ON id IS NOT DISTINCT FROM transaction_id
