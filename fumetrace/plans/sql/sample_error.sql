SELECT run_id, line_no, analyte, qc_corrected_ug, sample_bias, sample_uncertainty
FROM exposed_sample_results
