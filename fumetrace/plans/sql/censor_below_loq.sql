SELECT run_id, line_no, analyte, loq_per_sample, not_detected, qc_corrected_ug
FROM exposed_sample_results
