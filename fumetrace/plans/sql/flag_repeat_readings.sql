SELECT run_id, row_seq, sample_number, analyte, is_repeat
FROM candidate_readings
