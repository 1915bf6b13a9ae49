-- uses: silver_dedup, gold_features
SELECT sale.transaction_id, sale.transaction_date, sale.product_name, sale.destination_city,
       known.transaction_date AS feature_date, known.total_demand AS last_demand,
       known.avg_unit_price, known.moving_avg_7
FROM silver_dedup AS sale
ASOF LEFT JOIN gold_features AS known
  ON sale.product_name = known.product_name AND sale.destination_city = known.destination_city
 AND sale.transaction_date > known.transaction_date
