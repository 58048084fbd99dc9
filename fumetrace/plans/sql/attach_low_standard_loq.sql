SELECT run_id, row_seq, analyte, nominal, loq
FROM low_standard_scores
