SELECT g.run_id, line_no, sample_number, count(row_seq) AS n_readings, min(measured_at) AS first_measured_at,
    max(loaded_at) AS last_loaded_at, count(row_seq) = 0 AS pending
FROM clean_register g
LEFT JOIN clean_readings r ON r.run_id = g.run_id AND sample_id = sample_number AND role = 'sample'
GROUP BY ALL
