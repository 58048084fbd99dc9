SELECT run_id, row_seq, matrix, analyte, qc_blank_ug
FROM spike_recoveries
