SELECT run_id, line_no, analyte, total_ug, screen_failed, screened_ug
FROM field_blank_results
