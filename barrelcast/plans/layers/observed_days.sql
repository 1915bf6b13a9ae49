-- The daily totals that have a date, both names and a demand.
-- uses: gold_daily_totals
SELECT * FROM gold_daily_totals
WHERE transaction_date IS NOT NULL AND product_name IS NOT NULL
  AND destination_city IS NOT NULL AND total_demand IS NOT NULL
