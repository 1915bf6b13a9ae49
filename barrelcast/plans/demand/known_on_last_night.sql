-- The records that had arrived when the run for the extract's latest confirmed date started.
SELECT *
FROM (SELECT *, coalesce(max(transaction_date) FILTER (transaction_date <= ingestion_timestamp::DATE) OVER (),
                         max(transaction_date) OVER ()) AS night
      FROM main.demand_transactions)
WHERE coalesce(ingestion_timestamp < night + TIME '18:30:00', transaction_date <= night, true)
