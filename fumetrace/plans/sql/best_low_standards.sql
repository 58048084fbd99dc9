SELECT run_id, analyte, row_seq, sample_id, nominal, conc, loq, recovery,
    count(*) OVER (PARTITION BY run_id, analyte) AS n_acceptable
FROM low_standard_scores
WHERE acceptable
QUALIFY row_number() OVER (PARTITION BY run_id, analyte ORDER BY nominal DESC, row_seq) = 1
