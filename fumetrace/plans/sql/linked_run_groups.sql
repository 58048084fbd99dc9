WITH RECURSIVE members AS (
    SELECT DISTINCT run_id, order_id FROM sample_logins
), links AS (
    SELECT DISTINCT a.run_id AS here, b.run_id AS there FROM members a JOIN members b USING (order_id)
), reached AS (
    SELECT DISTINCT run_id, run_id AS origin FROM members
    UNION
    SELECT there, origin FROM reached JOIN links ON here = run_id WHERE origin < there
), labels AS (
    SELECT run_id, min(origin) AS group_run_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_run_id, count(DISTINCT run_id) AS n_runs, count(DISTINCT order_id) AS n_orders
    FROM labels JOIN members USING (run_id) GROUP BY ALL
)
SELECT run_id, group_run_id, n_runs, n_orders FROM labels JOIN sizes USING (group_run_id)
