SELECT run_id, order_id, matrix, analyte, count(*) OVER blanks AS n_blanks, line_no AS blank_line_no,
    sample_number AS blank_sample_number, screened_ug AS blank_ug, screen_failed AS blank_failed, loq_per_sample
FROM field_blank_results
WHERE order_id IS NOT NULL AND matrix IS NOT NULL
WINDOW blanks AS (PARTITION BY run_id, order_id, matrix, analyte)
QUALIFY row_number() OVER (blanks ORDER BY screened_ug, line_no) = 1
