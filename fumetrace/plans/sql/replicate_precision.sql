WITH solutions AS (
    SELECT run_id, analyte, count(*) AS n, var_samp(conc) / avg(conc) ** 2 AS relative_variance
    FROM candidate_readings JOIN element_limits USING (analyte)
    WHERE conc BETWEEN loq_filter / 10 AND ceiling AND conc > 0
    GROUP BY run_id, sample_number, analyte, wavelength, dilution, prep_volume
    HAVING n > 1
)
SELECT instrument_id, analyte, count(*) AS n_solutions, sum(n - 1)::BIGINT AS degrees_of_freedom,
    sqrt(weighted_avg(relative_variance, n - 1)) AS pooled_rsd, sqrt(max(relative_variance)) AS worst_rsd
FROM solutions JOIN instrument_runs USING (run_id)
WHERE instrument_id IS NOT NULL
GROUP BY instrument_id, analyte
