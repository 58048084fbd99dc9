-- The readings that the usual or the strict report takes for a registered sample, with QC figures and limits.
WITH used AS (
    SELECT run_id, row_seq FROM chosen_readings UNION SELECT run_id, row_seq FROM over_range_readings
), taken AS MATERIALIZED (
    SELECT * FROM candidate_readings SEMI JOIN used USING (run_id, row_seq)
)
SELECT run_id, line_no, analyte, test_name, order_id, method, sample_number, customer_sample_number, requested_test,
    is_blank, matrix, blank_corrected, air_volume, sampling_time, row_seq, wavelength, conc, dilution, prep_volume,
    total_ug, ceiling, total_prep_volume, measured_at,
    coalesce(recovery, 1) AS recovery, qc_uncertainty, qc_bias, coalesce(qc_passed, false) AS qc_passed,
    CASE WHEN matrix = 'Wipe' THEN 'LOQ_wipe' ELSE 'LOQ_filter' END AS loq_type,
    CASE WHEN matrix = 'Wipe' THEN 'TLV_wipe' ELSE 'TLV_filter' END AS tlv_type,
    CASE WHEN matrix = 'Wipe' THEN tlv_wipe ELSE tlv_filter END AS tlv,
    CASE WHEN matrix = 'Wipe' THEN loq_wipe / 20 ELSE loq_filter / 10 END AS loq,
    loq * dilution * prep_volume AS loq_per_sample,
    coalesce(total_ug < loq_per_sample, false) AS not_detected
FROM clean_register
JOIN taken USING (run_id, sample_number)
LEFT JOIN qc_recovery_stats USING (run_id, matrix, analyte)
LEFT JOIN element_limits USING (analyte)
