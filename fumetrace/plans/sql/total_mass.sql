SELECT run_id, row_seq, dilution, prep_volume, conc, total_ug
FROM clean_readings
