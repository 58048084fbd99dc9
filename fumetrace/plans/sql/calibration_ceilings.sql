SELECT run_id, analyte, max(worth) AS ceiling, count(*) AS n_standards, count(*) FILTER (passed) AS n_passed
FROM score_high_standards
GROUP BY ALL
