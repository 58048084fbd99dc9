WITH new_report AS (
    WITH sample_logins AS (SELECT * FROM merge_register_amendments)
    SELECT *, [test_name] AS name FROM (${exposure_report})
), old_report AS (
    SELECT *, [test_name] AS name FROM (${exposure_report})
)
SELECT run_id, line_no, analyte, is_compound, name[1] AS test_name,
    CASE WHEN o.units IS NULL THEN 'added' WHEN n.units IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    o.result AS old_result, n.result AS new_result, o.units AS old_units, n.units AS new_units,
    o.not_detected AS old_not_detected, n.not_detected AS new_not_detected
FROM old_report o FULL JOIN new_report n USING (run_id, line_no, analyte, is_compound, name)
WHERE o.units IS DISTINCT FROM n.units OR o.not_detected <> n.not_detected OR (o.result IS NULL) <> (n.result IS NULL)
    OR abs(o.result - n.result) > 1e-9 * greatest(abs(o.result), abs(n.result))
