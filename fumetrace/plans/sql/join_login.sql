SELECT run_id, line_no, analyte, sample_number, row_seq, total_ug
FROM clean_register JOIN chosen_readings USING (run_id, sample_number)
