SELECT run_id, row_seq, analyte_name AS label, analyte
FROM export_cells JOIN clean_readings USING (run_id, row_seq)
