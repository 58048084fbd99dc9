SELECT run_id, line_no, analyte, is_compound, test_name, order_id, sample_number, result, units, tlv_ratio,
    tlv_ratio * (1 - coalesce(qc_uncertainty, 0)) AS lower_ratio,
    tlv_ratio * (1 + coalesce(qc_uncertainty, 0)) AS upper_ratio,
    CASE WHEN not_detected THEN CASE WHEN tlv_ratio > 1 THEN 'loq_above_limit' END
         WHEN lower_ratio > 1 THEN 'above' WHEN upper_ratio > 1 THEN 'possibly_above' END AS verdict
FROM exposure_report
WHERE is_blank IS DISTINCT FROM 1 AND verdict IS NOT NULL
