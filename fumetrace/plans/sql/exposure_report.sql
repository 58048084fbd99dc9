WITH forms AS (
    SELECT *, false AS is_compound, 1e0 AS conversion_factor FROM element_results
    UNION ALL
    SELECT e.* REPLACE (to_analyte AS test_name), true, multiplier
    FROM element_results e JOIN compound_factors ON from_analyte = e.test_name
)
SELECT run_id, line_no, analyte, is_compound, test_name, order_id, method, sample_number, customer_sample_number,
    requested_test, is_blank, matrix, blank_corrected, air_volume, sampling_time, wavelength, conc, dilution,
    prep_volume, total_ug, ceiling, total_prep_volume, recovery, qc_uncertainty, qc_bias, qc_passed, loq_type,
    tlv_type, tlv, loq * conversion_factor AS loq, loq_per_sample * conversion_factor AS loq_per_sample,
    not_detected, blank_ug, blank_failed, blank_corrected_ug, qc_corrected_ug, sample_bias, sample_uncertainty,
    element_tlv_ratio, conversion_factor, forms.result * conversion_factor AS result, units,
    forms.result * conversion_factor / nullif(tlv, 0) AS tlv_ratio
FROM forms
