-- The settings with NaN as null. Not by isnan, which DuckDB answers from Parquet statistics that omit NaN.
SELECT element AS analyte, test AS test_name,
    CASE WHEN loq_filter::VARCHAR <> 'nan' THEN loq_filter END AS loq_filter,
    CASE WHEN loq_wipe::VARCHAR <> 'nan' THEN loq_wipe END AS loq_wipe,
    CASE WHEN tlv_filter::VARCHAR <> 'nan' THEN tlv_filter END AS tlv_filter,
    CASE WHEN tlv_wipe::VARCHAR <> 'nan' THEN tlv_wipe END AS tlv_wipe
FROM element_settings
