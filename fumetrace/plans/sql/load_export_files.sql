SELECT run_id, number AS row_seq, cell[1] AS sample_id, cell[2] AS analyte_name, cell[3] AS wavelength,
    cell[4] AS conc_calib, cell[5] AS diluted_to_vol, cell[6] AS sample_prep_vol, cell[7] AS description,
    len(list_filter(extra, lambda text: regexp_full_match(text, '[ \t\n\r\f\v]*|N/A|NA|NaN'))) = 0 AS extra_cells_filled
FROM inbox_records
WHERE kind = 'export'
