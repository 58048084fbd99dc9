WITH verdicts AS (
    SELECT run_id, line_no, analyte, is_compound, [test_name] AS name, side,
        CASE WHEN result IS NULL THEN 'no_result' WHEN not_detected THEN 'not_detected'
             WHEN tlv_ratio > 1 THEN 'above' ELSE 'detected' END AS verdict
    FROM (SELECT *, 'usual' AS side FROM exposure_report
          UNION ALL BY NAME SELECT *, 'strict' AS side FROM strict_exposure_report)
    WHERE is_blank IS DISTINCT FROM 1
)
SELECT analyte, is_compound, coalesce(u.verdict, 'absent') AS usual_verdict,
    coalesce(s.verdict, 'absent') AS strict_verdict, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs
FROM (SELECT * FROM verdicts WHERE side = 'usual') u
FULL JOIN (SELECT * FROM verdicts WHERE side = 'strict') s USING (run_id, line_no, analyte, is_compound, name)
GROUP BY ALL
