SELECT run_id, line_no, analyte, test_name, conversion_factor
FROM exposure_report
WHERE is_compound
