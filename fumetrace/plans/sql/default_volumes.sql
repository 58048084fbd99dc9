SELECT run_id, row_seq, coalesce(diluted_to_vol, '1') AS diluted_to_vol,
    coalesce(sample_prep_vol, '1') AS sample_prep_vol
FROM export_cells
