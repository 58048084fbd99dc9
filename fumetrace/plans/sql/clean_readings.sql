WITH numbers AS (
    SELECT *, list_transform(
        [wavelength, conc_calib, description, coalesce(diluted_to_vol, '1'), coalesce(sample_prep_vol, '1')],
        lambda cell: CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                           AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END) AS number,
        CASE WHEN NOT regexp_matches(sample_id, '^\pL') THEN 'sample'
             WHEN sample_id LIKE 'HIGH%' THEN 'high'
             WHEN sample_id LIKE 'QCB%' THEN 'qc_blank'
             WHEN sample_id LIKE 'QC%' THEN 'spike'
             WHEN sample_id LIKE 'LSD-%' THEN 'low'
             WHEN sample_id IN ('ICV1', 'CCVF') THEN 'verification'
             ELSE 'other' END AS role
    FROM export_cells
)
SELECT run_id, row_seq, sample_id, role,
    CASE WHEN role IN ('spike', 'qc_blank') THEN
        CASE right(sample_id, 3) WHEN 'MCE' THEN '0.8u MCE Filter' WHEN 'PVC' THEN '5u PVC Filter'
                                 WHEN 'IPE' THEN 'Wipe' ELSE right(sample_id, 3) END END AS qc_matrix,
    nullif(trim(trim(left(analyte_name, 2), ' '), '.'), '') AS analyte,
    number[1] AS wavelength,
    number[2] AS conc,
    try_cast(trunc(number[4]) AS INT) AS dilution,
    try_cast(trunc(number[5]) AS INT) AS prep_volume,
    number[3] AS nominal,
    dilution::BIGINT * prep_volume * conc AS total_ug,
    measured_at, loaded_at
FROM numbers
