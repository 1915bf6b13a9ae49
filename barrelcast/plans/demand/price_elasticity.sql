-- uses: observed_days
WITH centred AS (
    SELECT product_name, destination_city,
           ln(avg_unit_price) - avg(ln(avg_unit_price)) OVER series AS x,
           ln(total_demand) - avg(ln(total_demand)) OVER series AS y,
           count(DISTINCT avg_unit_price) OVER series AS prices
    FROM observed_days
    WHERE total_demand > 0 AND avg_unit_price > 0
    WINDOW series AS (PARTITION BY product_name, destination_city)
)
SELECT product_name, count(*) AS day_count, count(DISTINCT destination_city) AS city_count,
       CASE WHEN max(prices) > 1 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY ALL
