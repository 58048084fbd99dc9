SELECT run_id, matrix, analyte, n_passed, sd_recovery
FROM qc_recovery_stats
