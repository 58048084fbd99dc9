WITH cells AS (
    SELECT run_id, number,
        list_transform(cell, lambda c: CASE WHEN c NOT IN ('N/A', 'NA', 'NaN') THEN c END) AS texts,
        list_transform(cell, lambda c: CASE WHEN regexp_full_match(c, ' *[+-]?[0-9]+ *') THEN c END) AS integers,
        list_transform(cell, lambda c:
            CASE WHEN regexp_full_match(c, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(try_cast(c AS DOUBLE)) THEN try_cast(c AS DOUBLE) END) AS decimals
    FROM inbox_records
    WHERE kind = 'register'
)
SELECT run_id, number AS line_no, try_cast(integers[1] AS BIGINT) AS order_id, texts[2] AS sample_details_method,
    texts[3] AS modified, texts[4] AS sample_number, texts[5] AS customer_sample_number, texts[6] AS test,
    try_cast(integers[7] AS INT) AS is_blank, texts[8] AS matrix, texts[9] AS blank_corrected,
    decimals[10] AS volume, decimals[11] AS sampling_time
FROM cells
