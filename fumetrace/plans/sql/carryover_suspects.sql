WITH neighbours AS (
    SELECT *, lag(row_seq) OVER line AS previous_row_seq, lag(sample_id) OVER line AS previous_sample_id,
        lag(conc) OVER line AS previous_conc
    FROM clean_readings
    WHERE analyte IS NOT NULL AND wavelength IS NOT NULL AND conc IS NOT NULL
    WINDOW line AS (PARTITION BY run_id, analyte, wavelength ORDER BY row_seq)
)
SELECT run_id, row_seq, sample_id, analyte, conc, previous_row_seq, previous_sample_id, previous_conc
FROM neighbours LEFT JOIN calibration_ceilings USING (run_id, analyte)
WHERE role = 'sample' AND conc > 0 AND previous_sample_id IS DISTINCT FROM sample_id
    AND previous_conc > coalesce(ceiling, 10) AND previous_conc >= 100 * conc
