SELECT * EXCLUDE (is_repeat)
FROM candidate_readings
WHERE NOT (is_repeat AND conc > ceiling)
QUALIFY row_number() OVER (PARTITION BY run_id, sample_number, analyte ORDER BY total_prep_volume, row_seq) = 1
