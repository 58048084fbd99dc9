SELECT run_id, row_seq, analyte, conc, ceiling
FROM candidate_readings
