WITH events AS (
    SELECT DISTINCT * FROM login_amendments WHERE amended_at IS NOT NULL AND change_type = 'upsert'
    UNION ALL BY NAME SELECT DISTINCT amendment_id, amended_at, change_type, run_id, line_no FROM login_amendments
    WHERE amended_at IS NOT NULL AND change_type = 'delete'
    UNION ALL BY NAME SELECT DISTINCT * FROM sample_logins
), states AS (
    SELECT *, CASE WHEN change_type IS DISTINCT FROM 'delete' THEN [
        blank_corrected, customer_sample_number, is_blank::VARCHAR, matrix, modified, order_id::VARCHAR,
        sample_details_method, sample_number, sampling_time::VARCHAR, test, volume::VARCHAR] END AS cells
    FROM events
), changes AS (
    SELECT *, lag(cells) OVER (PARTITION BY run_id, line_no ORDER BY amended_at NULLS FIRST, amendment_id) AS earlier
    FROM states
    QUALIFY cells IS DISTINCT FROM earlier
)
SELECT run_id, line_no, row_number() OVER w AS version_no,
    CASE WHEN amendment_id IS NULL THEN 'original' WHEN cells IS NULL THEN 'deleted'
         WHEN earlier IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
    amendment_id, amended_at AS valid_from, lead(amended_at) OVER w AS valid_to,
    CASE WHEN change_kind = 'changed' THEN array_to_string(list_filter(
        ['blank_corrected', 'customer_sample_number', 'is_blank', 'matrix', 'modified', 'order_id',
         'sample_details_method', 'sample_number', 'sampling_time', 'test', 'volume'],
        lambda name, place: cells[place] IS DISTINCT FROM earlier[place]), ',') END AS changed_columns,
    * EXCLUDE (run_id, line_no, amendment_id, amended_at, change_type, cells, earlier)
FROM changes
WINDOW w AS (PARTITION BY run_id, line_no ORDER BY amended_at NULLS FIRST, amendment_id)
