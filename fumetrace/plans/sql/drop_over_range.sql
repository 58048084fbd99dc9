SELECT run_id, row_seq, sample_number, analyte, conc, ceiling, is_repeat
FROM candidate_readings
WHERE NOT (is_repeat AND conc > ceiling)
