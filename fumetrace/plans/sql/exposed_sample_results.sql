WITH corrected AS (
    SELECT m.* EXCLUDE (loq_per_sample, not_detected), b.loq_per_sample, blank_ug, blank_failed,
        (total_ug - blank_ug) / recovery AS mass
    FROM sample_masses m LEFT JOIN chosen_field_blanks b USING (run_id, order_id, matrix, analyte)
    WHERE is_blank IS DISTINCT FROM 1
)
SELECT run_id, line_no, analyte, order_id, matrix, sample_number, measured_at, sampling_time, total_ug, qc_passed, tlv,
    loq_per_sample, coalesce(mass < loq_per_sample, false) AS not_detected, blank_ug, blank_failed,
    total_ug - blank_ug AS blank_corrected_ug,
    CASE WHEN not_detected THEN loq_per_sample ELSE mass END AS qc_corrected_ug,
    qc_corrected_ug * qc_bias AS sample_bias, qc_corrected_ug * qc_uncertainty AS sample_uncertainty,
    qc_corrected_ug / CASE WHEN matrix = 'Wipe' THEN 1 ELSE nullif(air_volume, 0) END / nullif(tlv, 0)
        AS element_tlv_ratio,
    qc_corrected_ug / CASE WHEN matrix = 'Wipe' THEN 1 ELSE nullif(air_volume, 0) END AS result,
    CASE WHEN matrix = 'Wipe' THEN 'µg/100cm²' ELSE 'mg/m³' END AS units
FROM corrected
