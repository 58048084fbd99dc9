SELECT run_id, line_no, analyte, total_ug, blank_ug, blank_corrected_ug
FROM exposed_sample_results
