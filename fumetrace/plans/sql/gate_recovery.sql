SELECT run_id, row_seq, recovery, passed, CASE WHEN passed THEN recovery END AS qc_factor
FROM spike_recoveries
