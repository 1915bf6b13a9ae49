-- Every filled field of every record, with its header name and what it can be read as.
-- uses: csv_lines
WITH names AS (
    SELECT file_name, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS column_no
    FROM csv_lines WHERE line_no = 1
),
texts AS (
    SELECT file_name, line_no, unnest(fields) AS text, generate_subscripts(fields, 1) AS column_no
    FROM csv_lines WHERE line_no > 1
),
filled AS (
    SELECT *, trim(text, ' ') AS bare FROM texts JOIN names USING (file_name, column_no) WHERE text <> ''
)
SELECT file_name, line_no, column_no, column_name, text, length(bare) > 10 AS has_time,
       CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN TRY_CAST(bare AS INTEGER) END AS as_int,
       CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN TRY_CAST(bare AS BIGINT) END AS as_bigint,
       regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_decimal,
       CASE WHEN is_decimal AND isfinite(TRY_CAST(bare AS DOUBLE)) THEN TRY_CAST(bare AS DOUBLE) END AS as_double,
       CASE WHEN regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
            THEN TRY_CAST(bare[:10] AS DATE) END AS as_date
FROM filled
