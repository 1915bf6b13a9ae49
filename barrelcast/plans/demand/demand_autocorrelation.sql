-- uses: observed_days
SELECT own.product_name, own.destination_city, (own.transaction_date - past.transaction_date)::INTEGER AS lag_days,
       count(*) AS pair_count,
       CASE WHEN count(DISTINCT own.total_demand) > 1 AND count(DISTINCT past.total_demand) > 1
            THEN corr(own.total_demand, past.total_demand) END AS correlation
FROM observed_days AS own
JOIN observed_days AS past
  ON past.product_name = own.product_name AND past.destination_city = own.destination_city
 AND past.transaction_date BETWEEN own.transaction_date - 28 AND own.transaction_date - 1
GROUP BY ALL
HAVING count(*) >= 3
