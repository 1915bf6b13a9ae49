SELECT supplier_name, product_name,
       count(*) FILTER (order_status = 'OPEN') AS open_orders,
       count(lead_days) AS timed_orders,
       avg(lead_days) AS mean_lead_days,
       stddev_samp(lead_days) AS std_lead_days,
       list(lead_days ORDER BY lead_days NULLS LAST)[(9 * count(lead_days) + 9) // 10]::INTEGER AS p90_lead_days,
       count(lead_days) FILTER (received_date <= due_date AND received_quantity >= ordered_quantity)
           / nullif(count(lead_days), 0) AS on_time_in_full
FROM (SELECT DISTINCT *,
             CASE WHEN order_status = 'RECEIVED' AND received_date >= order_date
                  THEN received_date - order_date END AS lead_days
      FROM supply_orders
      WHERE order_status IN ('OPEN', 'RECEIVED'))
GROUP BY supplier_name, product_name
