WITH checks AS (
    SELECT * FROM clean_readings WHERE conc IS NOT NULL AND (sample_id = 'ICV1' OR sample_id LIKE 'CCV%')
)
SELECT r.run_id, r.row_seq, r.sample_number, r.analyte,
    b.row_seq AS before_row_seq, b.conc AS before_conc, a.row_seq AS after_row_seq, a.conc AS after_conc,
    coalesce(b.conc > 0 AND a.conc / nullif(b.conc, 0) BETWEEN 0.9e0 AND 1.1e0, false) AS bracketed
FROM chosen_readings r
ASOF LEFT JOIN checks b
    ON b.run_id = r.run_id AND b.analyte = r.analyte AND b.wavelength = r.wavelength AND b.row_seq < r.row_seq
ASOF LEFT JOIN checks a
    ON a.run_id = r.run_id AND a.analyte = r.analyte AND a.wavelength = r.wavelength AND a.row_seq > r.row_seq
