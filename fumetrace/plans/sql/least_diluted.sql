SELECT run_id, sample_number, analyte, row_seq, total_prep_volume, total_ug
FROM chosen_readings
