-- One row per transaction, with both names in their usual spelling.
-- uses: silver_dedup, name_variants
SELECT silver_dedup.* REPLACE (coalesce(product.usual_spelling, product_name) AS product_name,
                               coalesce(city.usual_spelling, destination_city) AS destination_city)
FROM silver_dedup
LEFT JOIN name_variants AS product ON product.source_column = 'product_name' AND product.spelling = product_name
LEFT JOIN name_variants AS city ON city.source_column = 'destination_city' AND city.spelling = destination_city
