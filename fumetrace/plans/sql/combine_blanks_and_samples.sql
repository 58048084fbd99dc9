SELECT run_id, line_no, analyte, is_blank, blank_ug, not_detected, result, units
FROM element_results
