WITH exports AS (
    SELECT run_id, count(*) AS n FROM clean_readings GROUP BY ALL
), registers AS (
    SELECT run_id, count(*) AS n FROM clean_register GROUP BY ALL
), reports AS (
    SELECT run_id, count(*) AS n, count(result) AS results FROM exposure_report GROUP BY ALL
)
SELECT run_id, coalesce(exports.n, 0) AS n_readings, coalesce(registers.n, 0) AS n_register_lines,
    coalesce(reports.n, 0) AS n_report_rows, coalesce(results, 0) AS n_results,
    CASE WHEN n_readings = 0 THEN 'no_export' WHEN n_register_lines = 0 THEN 'no_register'
         WHEN n_report_rows = 0 THEN 'no_rows' ELSE 'reported' END AS run_status
FROM exports FULL JOIN registers USING (run_id) LEFT JOIN reports USING (run_id)
