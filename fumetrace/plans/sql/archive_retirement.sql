WITH all_rows AS (
    SELECT run_id, loaded_at AS moment FROM readings
    UNION ALL SELECT run_id, NULL FROM sample_logins
    UNION ALL SELECT run_id, amended_at FROM login_amendments
), runs AS (
    SELECT run_id, max(moment) AS last_activity, count(*) AS n_rows,
        CASE WHEN last_activity IS NULL THEN 'undated' WHEN last_activity >= '2025-07-01' THEN 'active' END AS reason
    FROM all_rows GROUP BY run_id
), held AS (
    SELECT DISTINCT group_run_id, 'linked' AS link FROM runs JOIN linked_run_groups USING (run_id) WHERE reason NOTNULL
)
SELECT run_id, last_activity, coalesce(reason, link, 'retired') AS decision,
    if(decision = 'retired', 0, n_rows) AS n_live_rows, n_rows - n_live_rows AS n_cold_rows
FROM runs LEFT JOIN linked_run_groups USING (run_id) LEFT JOIN held USING (group_run_id)
