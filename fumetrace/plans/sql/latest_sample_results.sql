WITH per_run AS (
    SELECT * FROM exposed_sample_results
    WHERE result IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, sample_number, analyte ORDER BY line_no) = 1
)
SELECT sample_number, analyte, count(*) OVER (PARTITION BY sample_number, analyte) AS n_runs,
    run_id, result, units, not_detected, lead(run_id) OVER latest AS previous_run_id,
    lead(result) OVER latest AS previous_result, lead(units) OVER latest AS previous_units
FROM per_run
WINDOW latest AS (PARTITION BY sample_number, analyte ORDER BY measured_at DESC, run_id DESC)
QUALIFY row_number() OVER latest = 1
