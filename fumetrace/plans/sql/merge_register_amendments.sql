WITH winners AS (
    SELECT * FROM login_amendments
    WHERE amended_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY run_id, line_no ORDER BY amended_at DESC, amendment_id DESC) = 1
)
SELECT DISTINCT * FROM sample_logins ANTI JOIN winners USING (run_id, line_no)
UNION ALL BY NAME
SELECT * EXCLUDE (amended_at, change_type) FROM winners WHERE change_type = 'upsert'
