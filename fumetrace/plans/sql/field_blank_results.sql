SELECT run_id, line_no, analyte, order_id, matrix, sample_number, measured_at, total_ug, loq_per_sample, not_detected,
    coalesce(total_ug > 3 * loq * prep_volume * dilution, false) AS screen_failed,
    CASE WHEN screen_failed OR total_ug < 0 THEN 0 ELSE total_ug END AS screened_ug,
    CASE WHEN not_detected THEN loq_per_sample ELSE total_ug END / 1000 AS result,
    'mg/sample' AS units
FROM sample_masses
WHERE is_blank = 1
