SELECT run_id, row_seq, analyte, sample_id, nominal, conc, loq_filter / 10 AS loq,
    conc / nullif(nominal, 0) AS recovery,
    coalesce(nominal <= loq AND recovery BETWEEN 0.65e0 AND 1.35e0
        AND wavelength IS NOT NULL AND dilution IS NOT NULL AND prep_volume IS NOT NULL, false) AS acceptable
FROM clean_readings LEFT JOIN element_limits USING (analyte)
WHERE role = 'low' AND analyte IS NOT NULL
