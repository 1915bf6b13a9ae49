-- uses: onehot_vocabulary, onehot_encode
WITH names AS (
    SELECT input_index,
           if(count(*) OVER (PARTITION BY lower(plain)) > 1, plain || '__' || input_index, plain) AS column_name
    FROM (SELECT *, replace(source_column || '_' || category, ' ', '_') AS plain FROM onehot_vocabulary)
),
ones AS (SELECT split_name, unnest([product_input, city_input]) AS input_index FROM onehot_encode)
SELECT input_index, column_name,
       count(*) FILTER (split_name = 'training') AS training_ones,
       count(*) FILTER (split_name = 'validation') AS validation_ones,
       count(*) FILTER (split_name = 'testing') AS testing_ones
FROM names JOIN ones USING (input_index)
GROUP BY ALL
