-- Each export line once, with missing cells as null.
SELECT DISTINCT run_id, row_seq, measured_at, loaded_at,
    nullif(regexp_replace(
        COLUMNS(['sample_id', 'analyte_name', 'wavelength', 'conc_calib', 'diluted_to_vol', 'sample_prep_vol',
                 'description']),
        '^([ \t\n\r\f\v]*|N/A|NA|NaN)$', ''), '') AS "\0"
FROM readings
