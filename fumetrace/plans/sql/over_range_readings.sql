SELECT run_id, sample_number, analyte, count(*) OVER sample_element AS n_candidates,
    CASE WHEN is_repeat THEN 'lost' ELSE 'kept' END AS outcome,
    row_seq, conc, dilution, total_ug, ceiling, dilution * conc / ceiling AS needed_dilution
FROM candidate_readings
WINDOW sample_element AS (PARTITION BY run_id, sample_number, analyte)
QUALIFY bool_and(conc > ceiling) OVER sample_element
    AND row_number() OVER (sample_element ORDER BY total_prep_volume DESC, row_seq) = 1
