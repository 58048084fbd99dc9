SELECT * FROM candidate_masses SEMI JOIN chosen_readings USING (run_id, row_seq)
