SELECT run_id, kind, status, CASE WHEN status = 'ok' THEN len(body) ELSE 0 END AS n_records
FROM current_inbox_files
