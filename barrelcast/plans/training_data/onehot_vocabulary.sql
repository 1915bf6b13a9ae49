-- uses: time_split
SELECT source_column, category,
       (6 + row_number() OVER (ORDER BY source_column DESC, category))::INTEGER AS input_index,
       count(*) AS training_rows
FROM time_split UNPIVOT (category FOR source_column IN (product_name, destination_city))
WHERE split_name = 'training'
GROUP BY source_column, category
