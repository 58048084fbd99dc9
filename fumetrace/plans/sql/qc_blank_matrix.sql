SELECT run_id, analyte,
    max(qc_blank_ug) FILTER (qc_matrix = '5u PVC Filter') AS pvc_ug,
    max(qc_blank_ug) FILTER (qc_matrix = '0.8u MCE Filter') AS mce_ug,
    max(qc_blank_ug) FILTER (qc_matrix = 'Wipe') AS wipe_ug,
    count(*) AS n_blanks,
    count(*) FILTER (qc_matrix NOT IN ('5u PVC Filter', '0.8u MCE Filter', 'Wipe')) AS n_other_media
FROM clean_readings JOIN first_qc_blanks USING (run_id, analyte, qc_matrix)
WHERE role = 'qc_blank'
GROUP BY ALL
