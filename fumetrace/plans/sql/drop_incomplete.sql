SELECT run_id, row_seq, sample_number, analyte, wavelength, conc, dilution, prep_volume
FROM candidate_readings
