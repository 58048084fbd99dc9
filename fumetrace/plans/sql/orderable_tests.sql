-- What each name stands for, without outer spaces and in ASCII lower case.
WITH names AS (
    SELECT test AS name, element AS item, 'element' AS matched_as, 1 AS precedence FROM element_settings
    UNION ALL SELECT to_analyte, to_analyte, 'compound', 2 FROM compound_conversions
    UNION ALL SELECT panel, element, 'panel', 3 FROM test_panels
)
SELECT DISTINCT translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS request,
    item, matched_as
FROM names
QUALIFY precedence = min(precedence) OVER (PARTITION BY request)
