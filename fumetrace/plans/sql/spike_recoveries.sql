SELECT run_id, row_seq, qc_matrix AS matrix, analyte, qc_blank_ug,
    (total_ug - qc_blank_ug) / nullif(trunc(nominal), 0) AS recovery,
    coalesce(recovery BETWEEN 0.9e0 AND 1.1e0, false) AS passed, measured_at
FROM clean_readings LEFT JOIN first_qc_blanks USING (run_id, analyte, qc_matrix)
WHERE role = 'spike' AND analyte IS NOT NULL
