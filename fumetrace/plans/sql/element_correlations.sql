WITH detected AS (
    SELECT run_id, line_no, analyte, ln(result) AS value
    FROM exposed_sample_results
    WHERE units = 'mg/m³' AND NOT not_detected AND result > 0
)
SELECT a.analyte AS analyte_a, b.analyte AS analyte_b, count(*) AS n_samples,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
        AS log_correlation,
    exp(avg(a.value - b.value)) AS typical_ratio
FROM detected a JOIN detected b USING (run_id, line_no)
WHERE a.analyte < b.analyte
GROUP BY a.analyte, b.analyte
HAVING n_samples >= 10
