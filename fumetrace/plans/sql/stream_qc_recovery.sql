SELECT run_id, matrix, analyte, n_spikes, n_passed, recovery, qc_uncertainty, qc_passed FROM qc_recovery_stats
