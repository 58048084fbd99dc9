SELECT run_id, line_no, analyte, is_compound, test_name, result, tlv, tlv_ratio
FROM exposure_report
