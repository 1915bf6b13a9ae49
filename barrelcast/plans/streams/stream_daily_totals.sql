-- uses: silver_dedup, gold_daily_totals
SELECT totals.*, count(*) AS transactions
FROM gold_daily_totals AS totals
JOIN silver_dedup AS sale
  ON sale.transaction_date IS NOT DISTINCT FROM totals.transaction_date
 AND sale.product_name IS NOT DISTINCT FROM totals.product_name
 AND sale.destination_city IS NOT DISTINCT FROM totals.destination_city
GROUP BY ALL
