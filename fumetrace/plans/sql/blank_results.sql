SELECT run_id, line_no, analyte, total_ug, loq_per_sample, not_detected, result, units
FROM field_blank_results
