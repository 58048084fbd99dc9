SELECT run_id, row_seq, analyte, nominal, total_ug / nullif(trunc(nominal), 0) AS recovery,
    coalesce(recovery BETWEEN 0.9e0 AND 1.1e0, false) AS passed,
    CASE WHEN passed THEN trunc(nominal) ELSE 10 END AS worth, measured_at
FROM clean_readings
WHERE role = 'high' AND analyte IS NOT NULL
