WITH masses AS (
    SELECT *, conc > ceiling AS over_range, coalesce(total_ug > 3 * loq * prep_volume * dilution, false) AS failed
    FROM candidate_masses
), blanks AS (
    SELECT run_id, order_id, matrix, analyte, failed AS blank_failed,
        CASE WHEN failed OR total_ug < 0 THEN 0 ELSE total_ug END AS blank_ug
    FROM masses
    WHERE is_blank = 1
    QUALIFY row_number() OVER (PARTITION BY run_id, order_id, matrix, analyte ORDER BY failed, blank_ug, line_no) = 1
), corrected AS (
    SELECT * EXCLUDE (not_detected), (total_ug - blank_ug) / recovery AS mass
    FROM masses LEFT JOIN blanks USING (run_id, order_id, matrix, analyte)
    WHERE is_blank IS DISTINCT FROM 1
), elements AS (
    SELECT *, coalesce(mass < loq_per_sample, false) AS not_detected,
        CASE WHEN not_detected THEN loq_per_sample ELSE mass END
            / CASE WHEN matrix = 'Wipe' THEN 1 ELSE nullif(air_volume, 0) END AS amount,
        CASE WHEN matrix = 'Wipe' THEN 'µg/100cm²' ELSE 'mg/m³' END AS units
    FROM corrected
    UNION ALL BY NAME
    SELECT *, CASE WHEN not_detected THEN loq_per_sample ELSE total_ug END / 1000 AS amount, 'mg/sample' AS units
    FROM masses
    WHERE is_blank = 1
), forms AS (
    SELECT *, false AS is_compound, 1e0 AS factor FROM elements
    UNION ALL
    SELECT e.* REPLACE (to_analyte AS test_name, CASE WHEN matrix = 'Wipe' THEN tlv ELSE compound_tlv END AS tlv),
        true, multiplier
    FROM elements e JOIN compound_factors ON from_analyte = e.test_name
)
SELECT run_id, line_no, analyte, is_compound, test_name, sample_number, is_blank, over_range, total_ug, blank_ug,
    blank_failed, loq_per_sample * factor AS loq_per_sample, not_detected, amount * factor AS result, units, tlv,
    result / nullif(tlv, 0) AS tlv_ratio
FROM forms
