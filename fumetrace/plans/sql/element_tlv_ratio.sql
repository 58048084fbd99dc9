SELECT run_id, line_no, analyte, result, tlv, element_tlv_ratio
FROM exposed_sample_results
