WITH marked AS (
    SELECT *, measured_at - lag(measured_at) OVER (PARTITION BY instrument_id ORDER BY measured_at)
        > INTERVAL 30 MINUTE AS after_pause
    FROM clean_readings JOIN instrument_runs USING (run_id)
    WHERE instrument_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY instrument_id ORDER BY measured_at) AS session_no
    FROM marked
)
SELECT instrument_id, min(measured_at) AS session_start, max(measured_at) AS session_end, count(*) AS n_readings,
    count(*) FILTER (role = 'sample') AS n_sample_readings,
    n_sample_readings > 0 AND count(*) FILTER (sample_id = 'ICV1') = 0 AS unchecked
FROM numbered
GROUP BY instrument_id, session_no
