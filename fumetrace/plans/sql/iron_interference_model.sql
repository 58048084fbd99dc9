WITH firsts AS (
    SELECT * FROM candidate_readings
    QUALIFY row_number() OVER (
        PARTITION BY run_id, sample_number, measured_at, analyte, wavelength ORDER BY row_seq) = 1
), iron AS (
    SELECT run_id, sample_number, measured_at, avg(conc) AS x FROM firsts WHERE analyte = 'Fe' GROUP BY ALL
), observations AS (
    SELECT analyte, a.wavelength AS short_wavelength, b.wavelength AS long_wavelength, x, b.conc - a.conc AS y
    FROM firsts a
    JOIN firsts b USING (run_id, sample_number, measured_at, analyte)
    JOIN iron USING (run_id, sample_number, measured_at)
    WHERE analyte <> 'Fe' AND a.wavelength < b.wavelength AND a.conc < 1 AND b.conc < 1
)
SELECT analyte, short_wavelength, long_wavelength, count(*) AS n_solutions, regr_intercept(y, x) AS intercept,
    regr_slope(y, x) AS iron_coefficient, CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM observations
GROUP BY analyte, short_wavelength, long_wavelength
HAVING n_solutions >= 10 AND min(x) < max(x)
