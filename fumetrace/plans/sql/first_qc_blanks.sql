SELECT run_id, analyte, qc_matrix, total_ug AS qc_blank_ug, row_seq AS first_row_seq
FROM clean_readings
WHERE role = 'qc_blank' AND analyte IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, analyte, qc_matrix ORDER BY row_seq) = 1
