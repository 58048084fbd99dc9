WITH judged AS (
    SELECT r.run_id, r.row_seq, unnest([
        CASE WHEN (conc_calib IS NOT NULL AND conc IS NULL) OR dilution IS NULL OR prep_volume IS NULL
            THEN 'bad_number' END,
        CASE WHEN r.analyte IS NULL THEN 'no_analyte' END,
        CASE WHEN role IN ('high', 'spike') AND nominal IS NULL THEN 'no_nominal' END,
        CASE WHEN role = 'sample' AND r.run_id NOT IN (SELECT run_id FROM sample_logins) THEN 'no_register' END,
        CASE WHEN role IN ('sample', 'low') AND r.analyte IS NOT NULL AND s.element IS NULL THEN 'unknown_element' END,
        CASE WHEN role = 'sample' AND r.analyte IS NOT NULL AND ceiling IS NULL THEN 'no_high_standard' END,
        CASE WHEN role = 'spike' AND r.analyte IS NOT NULL AND first_row_seq IS NULL THEN 'no_qc_blank' END,
        CASE WHEN role = 'qc_blank' AND first_row_seq < r.row_seq THEN 'repeated_qc_blank' END]) AS problem
    FROM clean_readings r
    JOIN export_cells USING (run_id, row_seq)
    LEFT JOIN calibration_ceilings USING (run_id, analyte)
    LEFT JOIN first_qc_blanks USING (run_id, analyte, qc_matrix)
    LEFT JOIN element_settings s ON s.element = r.analyte
)
SELECT run_id, problem, count(*) AS n_readings, min(row_seq) AS first_row_seq
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
