SELECT r.run_id, r.row_seq, r.sample_id, r.analyte,
    CASE WHEN c.row_seq IS NULL THEN 'incomplete'
         WHEN c.is_repeat AND c.conc > c.ceiling THEN 'over_range'
         WHEN w.row_seq <> r.row_seq THEN 'superseded'
         WHEN NOT EXISTS (SELECT 1 FROM clean_register g WHERE g.run_id = r.run_id AND g.sample_number = r.sample_id)
             THEN 'unregistered'
         ELSE 'reported' END AS disposition,
    w.row_seq AS chosen_row_seq
FROM clean_readings r
LEFT JOIN candidate_readings c ON c.run_id = r.run_id AND c.row_seq = r.row_seq
LEFT JOIN chosen_readings w ON w.run_id = r.run_id AND w.sample_number = r.sample_id AND w.analyte = r.analyte
WHERE r.role = 'sample'
