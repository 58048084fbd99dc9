SELECT run_id, row_seq, sample_id AS sample_number, dilution, prep_volume,
    prep_volume::BIGINT * dilution AS total_prep_volume
FROM clean_readings
WHERE role = 'sample'
