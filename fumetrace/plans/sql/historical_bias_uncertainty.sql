WITH days AS (
    SELECT DISTINCT instrument_id, matrix, analyte, measured_at::DATE AS qc_date FROM instrument_spikes
)
SELECT d.*, count(recovery) AS n_history, avg(recovery) AS mean_recovery, avg(recovery) - 1 AS qc_bias,
    2 * stddev_samp(recovery) / avg(recovery) AS qc_uncertainty
FROM days d LEFT JOIN instrument_spikes s
    ON s.instrument_id = d.instrument_id AND s.matrix = d.matrix AND s.analyte = d.analyte
    AND s.passed AND s.measured_at::DATE BETWEEN qc_date - 90 AND qc_date - 1
GROUP BY ALL
