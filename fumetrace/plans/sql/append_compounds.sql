SELECT run_id, line_no, analyte, is_compound, test_name, conversion_factor
FROM exposure_report
