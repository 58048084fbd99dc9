SELECT run_id, line_no, analyte, loq, dilution, prep_volume, loq_per_sample, total_ug, not_detected
FROM sample_masses
