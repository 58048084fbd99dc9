SELECT run_id, row_seq, analyte, nominal, loq, recovery
FROM low_standard_scores
WHERE acceptable
