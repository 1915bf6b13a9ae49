WITH spellings AS (
    SELECT source_column, spelling,
           trim(regexp_replace(lower(nfc_normalize(spelling)), '[ _]+', ' ', 'g'), ' ') AS folded_name,
           count(*) AS row_count
    FROM demand_transactions UNPIVOT (spelling FOR source_column IN (product_name, destination_city))
    GROUP BY ALL
)
SELECT *,
       first_value(spelling) OVER (PARTITION BY source_column, folded_name ORDER BY row_count DESC, spelling)
           AS usual_spelling
FROM spellings
QUALIFY count(*) OVER (PARTITION BY source_column, folded_name) > 1
