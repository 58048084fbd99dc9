SELECT run_id, line_no, analyte, is_compound, test_name, order_id, sample_number, customer_sample_number,
    requested_test, matched_as, not_detected, result, units, tlv_ratio
FROM exposure_report JOIN orderable_tests
    ON request = translate(trim(requested_test, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    AND is_compound = (matched_as = 'compound')
    AND item = CASE WHEN is_compound THEN test_name ELSE analyte END
