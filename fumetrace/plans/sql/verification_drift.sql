SELECT run_id, analyte,
    count(*) FILTER (sample_id = 'ICV1') AS n_opening, avg(conc) FILTER (sample_id = 'ICV1') AS opening_conc,
    count(*) FILTER (sample_id = 'CCVF') AS n_closing, avg(conc) FILTER (sample_id = 'CCVF') AS closing_conc,
    closing_conc / nullif(opening_conc, 0) AS drift_ratio,
    coalesce(drift_ratio BETWEEN 0.9e0 AND 1.1e0, false) AS is_stable
FROM clean_readings
WHERE role = 'verification' AND analyte IS NOT NULL AND conc IS NOT NULL
GROUP BY run_id, analyte
