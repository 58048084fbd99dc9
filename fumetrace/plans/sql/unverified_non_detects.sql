SELECT run_id, line_no, analyte, sample_number, loq_per_sample, count(row_seq) AS n_low_standards,
    CASE WHEN n_low_standards = 0 THEN 'none_measured' WHEN bool_or(nominal <= loq) THEN 'failed'
         ELSE 'none_low_enough' END AS reason
FROM exposed_sample_results LEFT JOIN low_standard_scores USING (run_id, analyte)
WHERE not_detected
GROUP BY run_id, line_no, analyte, sample_number, loq_per_sample
HAVING count(*) FILTER (acceptable) = 0
