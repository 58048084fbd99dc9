SELECT run_id, export_file_id, register_file_id, ready, count(line_no) AS n_report_rows, count(result) AS n_results,
    count(*) FILTER (not_detected) AS n_not_detected
FROM inbox_run_status LEFT JOIN exposure_report_from_files USING (run_id)
GROUP BY ALL
