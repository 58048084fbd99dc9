SELECT run_id, sample_id AS sample_number, analyte, row_seq, wavelength, conc, dilution, prep_volume, total_ug,
    coalesce(ceiling, 10) AS ceiling, prep_volume::BIGINT * dilution AS total_prep_volume, measured_at,
    count(*) OVER (PARTITION BY run_id, sample_id, analyte) > 1 AS is_repeat
FROM clean_readings LEFT JOIN calibration_ceilings USING (run_id, analyte)
WHERE role = 'sample' AND analyte IS NOT NULL AND wavelength IS NOT NULL AND total_ug IS NOT NULL
