WITH months AS (
    SELECT matrix, analyte, date_trunc('month', measured_at)::DATE AS month_start, count(*) AS n_blanks,
        count(*) FILTER (screen_failed) AS n_failed, avg(screen_failed::INT) AS failure_rate,
        median(total_ug) AS median_ug
    FROM field_blank_results
    WHERE matrix IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.failure_rate AS previous_failure_rate
FROM months m LEFT JOIN months p
    ON p.matrix = m.matrix AND p.analyte = m.analyte AND p.month_start + INTERVAL 1 MONTH = m.month_start
