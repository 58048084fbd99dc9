WITH affected AS (
    SELECT run_id, order_id, matrix, count(*) AS n_results, count(DISTINCT line_no) AS n_lines,
        count(DISTINCT analyte) AS n_analytes
    FROM exposed_sample_results
    WHERE blank_ug IS NULL AND order_id IS NOT NULL AND matrix IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, CASE WHEN bool_or(b.matrix = a.matrix) THEN 'not_measured'
                 WHEN count(b.line_no) > 0 THEN 'other_medium' ELSE 'not_submitted' END AS reason
FROM affected a LEFT JOIN clean_register b ON b.run_id = a.run_id AND b.order_id = a.order_id AND b.is_blank = 1
GROUP BY ALL
