WITH ordered AS (
    SELECT request, CASE WHEN matched_as = 'panel' THEN count(item) ELSE 1 END AS n_ordered
    FROM orderable_tests GROUP BY request, matched_as
), delivered AS (
    SELECT run_id, line_no, count(result) AS n FROM requested_test_results GROUP BY ALL
)
SELECT run_id, line_no, order_id, sample_number, requested_test, n_ordered, coalesce(n, 0) AS n_delivered
FROM clean_register
LEFT JOIN delivered USING (run_id, line_no)
LEFT JOIN ordered
    ON request = translate(trim(requested_test, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE is_blank IS DISTINCT FROM 1 AND (n_ordered IS NULL OR n_ordered > n_delivered)
