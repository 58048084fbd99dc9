SELECT run_id, line_no, analyte, blank_corrected_ug, recovery, blank_corrected_ug / recovery AS qc_corrected_ug
FROM element_results
WHERE is_blank IS DISTINCT FROM 1
