SELECT run_id, line_no, analyte, order_id, matrix, blank_ug, blank_failed, loq_per_sample
FROM exposed_sample_results
