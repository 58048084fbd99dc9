-- The results of exposed samples and of field blanks, with all columns of their masses.
SELECT m.* EXCLUDE (loq_per_sample, not_detected), r.loq_per_sample, r.not_detected, blank_ug, blank_failed,
    blank_corrected_ug, qc_corrected_ug, sample_bias, sample_uncertainty, element_tlv_ratio, result, units
FROM (SELECT * FROM exposed_sample_results UNION ALL BY NAME SELECT * FROM field_blank_results) r
JOIN sample_masses m USING (run_id, line_no, analyte)
