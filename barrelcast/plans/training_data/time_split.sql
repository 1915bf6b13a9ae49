-- uses: training_set
SELECT *, CASE WHEN row_number() OVER timeline <= (count(*) OVER () * 4 // 5) * 4 // 5 THEN 'training'
               WHEN row_number() OVER timeline <= count(*) OVER () * 4 // 5 THEN 'validation'
               ELSE 'testing' END AS split_name
FROM training_set
WINDOW timeline AS (ORDER BY transaction_date NULLS FIRST, feature_uid NULLS FIRST, total_demand NULLS FIRST)
