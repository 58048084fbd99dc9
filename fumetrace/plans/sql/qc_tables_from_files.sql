WITH readings AS (
    SELECT * REPLACE (CASE WHEN extra_cells_filled THEN wavelength END AS wavelength),
        NULL::TIMESTAMP AS measured_at, NULL::TIMESTAMP AS loaded_at
    FROM load_export_files SEMI JOIN (SELECT run_id FROM inbox_run_status WHERE ready) USING (run_id)
)
SELECT run_id, qc_table, analyte, matrix, n_checked, n_passed, ceiling, recovery, sd_recovery, qc_uncertainty,
    qc_passed, row_seq, nominal, loq
FROM (
    SELECT 'calibration_ceilings' AS qc_table, n_standards AS n_checked, * FROM (${calibration_ceilings})
    UNION ALL BY NAME SELECT 'qc_recovery_stats' AS qc_table, n_spikes AS n_checked, * FROM (${qc_recovery_stats})
    UNION ALL BY NAME SELECT 'best_low_standards' AS qc_table, n_acceptable AS n_passed, * FROM (${best_low_standards})
)
