-- The conversions with NaN as null. Not by isnan, which DuckDB answers from Parquet statistics that omit NaN.
SELECT from_analyte, to_analyte,
    CASE WHEN multiplier::VARCHAR <> 'nan' THEN multiplier END AS multiplier,
    CASE WHEN tlv_filter::VARCHAR <> 'nan' THEN tlv_filter END AS compound_tlv
FROM compound_conversions
