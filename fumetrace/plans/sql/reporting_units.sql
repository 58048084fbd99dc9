SELECT run_id, line_no, analyte, matrix, qc_corrected_ug, result, units
FROM exposed_sample_results
