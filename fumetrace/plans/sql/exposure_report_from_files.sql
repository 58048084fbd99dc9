WITH readings AS (
    SELECT * REPLACE (CASE WHEN extra_cells_filled THEN wavelength END AS wavelength),
        NULL::TIMESTAMP AS measured_at, NULL::TIMESTAMP AS loaded_at
    FROM load_export_files
), sample_logins AS (
    SELECT * FROM load_register_files
)
SELECT run_id, line_no, analyte, is_compound, test_name, order_id, sample_number, customer_sample_number, is_blank,
    matrix, total_ug, recovery, qc_passed, blank_ug, loq_per_sample, not_detected, result, units, tlv_ratio
FROM (${exposure_report})
