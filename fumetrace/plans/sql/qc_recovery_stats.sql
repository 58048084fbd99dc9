SELECT run_id, matrix, analyte, count(*) AS n_spikes, count(*) FILTER (passed) AS n_passed,
    avg(s.recovery) FILTER (passed) AS mean_recovery, stddev_samp(s.recovery) FILTER (passed) AS sd_recovery,
    2 * sd_recovery / mean_recovery AS qc_uncertainty, mean_recovery - 1 AS qc_bias, n_passed > 0 AS qc_passed,
    coalesce(mean_recovery, 1) AS recovery
FROM spike_recoveries s
GROUP BY run_id, matrix, analyte
