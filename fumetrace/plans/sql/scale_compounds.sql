SELECT run_id, line_no, analyte, test_name, conversion_factor, loq, loq_per_sample, result
FROM exposure_report
WHERE is_compound
