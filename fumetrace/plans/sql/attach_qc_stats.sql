SELECT run_id, line_no, analyte, matrix, mean_recovery, sd_recovery
FROM sample_masses LEFT JOIN qc_recovery_stats USING (run_id, matrix, analyte)
