WITH current AS (
    SELECT r.*, result_text
    FROM exposure_report r
    JOIN (SELECT run_id, line_no, analyte, measured_at FROM sample_masses) USING (run_id, line_no, analyte)
    JOIN requested_test_results q ON (q.run_id, q.line_no, q.analyte, q.is_compound) = (r.run_id, r.line_no, r.analyte, r.is_compound)
        AND q.test_name IS NOT DISTINCT FROM r.test_name
    JOIN rounded_report t ON (t.run_id, t.line_no, t.analyte, t.is_compound) = (r.run_id, r.line_no, r.analyte, r.is_compound)
        AND t.test_name IS NOT DISTINCT FROM r.test_name
    WHERE r.order_id IS NOT NULL AND r.result IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r.order_id, r.sample_number, r.analyte, r.is_compound, r.test_name
        ORDER BY measured_at DESC, r.run_id DESC, r.line_no) = 1
)
SELECT order_id,
    row_number() OVER (PARTITION BY order_id ORDER BY sample_number, analyte, is_compound, test_name) AS entry_no,
    sample_number, customer_sample_number, analyte, is_compound, test_name, run_id, line_no,
    if(not_detected, '<', '') || result_text AS result_text, units,
    if(blank_failed, 'B', '') || if(conc > ceiling, 'E', '') || if(qc_passed, '', 'Q') AS qualifiers
FROM current
