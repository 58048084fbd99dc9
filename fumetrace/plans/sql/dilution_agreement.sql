SELECT run_id, sample_number, analyte, c.row_seq, c.total_ug, r.row_seq AS rerun_row_seq,
    r.total_ug AS rerun_total_ug, r.total_ug / c.total_ug AS mass_ratio, mass_ratio BETWEEN 0.9e0 AND 1.1e0 AS agrees
FROM chosen_readings c
JOIN candidate_readings r USING (run_id, sample_number, analyte, wavelength)
JOIN element_limits USING (analyte)
WHERE c.total_ug > 0 AND r.total_prep_volume > c.total_prep_volume AND r.conc BETWEEN loq_filter / 10 AND r.ceiling
QUALIFY row_number() OVER (PARTITION BY run_id, sample_number, analyte ORDER BY r.total_prep_volume, r.row_seq) = 1
