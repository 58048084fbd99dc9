WITH periods AS (
    SELECT instrument_id, passed, measured_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS period_start
    FROM score_high_standards JOIN instrument_runs USING (run_id)
    WHERE instrument_id IS NOT NULL
)
SELECT instrument_id, period_start, count(*) AS n_standards, count(*) FILTER (NOT passed) AS n_failed,
    n_failed / n_standards AS failure_rate
FROM periods
GROUP BY instrument_id, period_start
