WITH points AS (
    SELECT *, date_diff('microsecond', TIMESTAMP '2025-01-01', measured_at) / 86400e6 AS x
    FROM instrument_spikes
    WHERE recovery BETWEEN 0.65e0 AND 1.35e0
), lines AS (
    SELECT instrument_id, analyte, count(*) AS n_spikes, regr_intercept(recovery, x) AS intercept,
        regr_slope(recovery, x) AS slope_per_day
    FROM points
    GROUP BY instrument_id, analyte
    HAVING n_spikes >= 10 AND count(DISTINCT measured_at::DATE) >= 3
)
SELECT lines.*, sqrt(sum((recovery - intercept - slope_per_day * x) ** 2) / (n_spikes - 2)) AS residual_sd,
    intercept + slope_per_day * (max(x) + 30) AS forecast_recovery
FROM lines JOIN points USING (instrument_id, analyte)
GROUP BY instrument_id, analyte, n_spikes, intercept, slope_per_day
