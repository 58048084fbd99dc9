SELECT run_id, matrix, analyte, n_passed, mean_recovery
FROM qc_recovery_stats
