SELECT run_id, row_seq, wavelength, conc, dilution, prep_volume, nominal
FROM clean_readings
