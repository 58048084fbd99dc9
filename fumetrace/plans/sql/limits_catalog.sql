WITH forms AS (
    SELECT *, false AS is_compound, 1e0 AS conversion_factor, NULL::DOUBLE AS compound_tlv FROM element_limits
    UNION ALL
    SELECT e.* REPLACE (to_analyte AS test_name), true, multiplier, compound_tlv
    FROM element_limits e JOIN compound_factors ON from_analyte = e.test_name
)
SELECT analyte, is_compound, test_name, conversion_factor, loq_filter / 10 * conversion_factor AS loq_filter_per_ml,
    loq_wipe / 20 * conversion_factor AS loq_wipe_per_ml, tlv_filter, tlv_wipe, compound_tlv,
    (row_number() OVER (ORDER BY analyte, is_compound, test_name))::INT AS list_position
FROM forms
