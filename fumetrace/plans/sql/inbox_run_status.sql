SELECT r.run_id, e.file_id AS export_file_id, coalesce(e.status, 'absent') AS export_status,
    g.file_id AS register_file_id, coalesce(g.status, 'absent') AS register_status,
    export_status = 'ok' AND register_status = 'ok' AS ready
FROM (SELECT DISTINCT run_id FROM inbox_files) r
LEFT JOIN current_inbox_files e ON e.run_id = r.run_id AND e.kind = 'export'
LEFT JOIN current_inbox_files g ON g.run_id = r.run_id AND g.kind = 'register'
