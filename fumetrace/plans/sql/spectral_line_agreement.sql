SELECT run_id, sample_number, measured_at, analyte, count(DISTINCT wavelength) AS n_lines,
    min(conc) AS min_conc, max(conc) AS max_conc,
    CASE WHEN max_conc > 0 THEN (max_conc - min_conc) / max_conc END AS relative_spread,
    coalesce(relative_spread > 0.2e0 AND max_conc >= loq_filter / 10, false) AS disagrees
FROM candidate_readings LEFT JOIN element_limits USING (analyte)
GROUP BY run_id, sample_number, measured_at, analyte, loq_filter
HAVING n_lines > 1
