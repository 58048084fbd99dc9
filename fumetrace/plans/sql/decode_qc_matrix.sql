SELECT run_id, row_seq, sample_id, qc_matrix
FROM clean_readings
WHERE role IN ('spike', 'qc_blank')
