WITH judged AS (
    SELECT *, tlv * CASE WHEN matrix = 'Wipe' THEN 1 ELSE air_volume END AS allowed_ug,
        NOT not_detected AND element_tlv_ratio > 1 AS above, coalesce(loq_per_sample, '-inf') AS least_ug
    FROM element_results
    WHERE element_tlv_ratio IS NOT NULL
)
SELECT run_id, line_no, analyte, sample_number, blank_ug, recovery, element_tlv_ratio,
    greatest(total_ug / recovery, least_ug) / allowed_ug AS ratio_without_blank,
    greatest(total_ug - blank_ug, least_ug) / allowed_ug AS ratio_without_recovery,
    blank_ug <> 0 AND (total_ug / recovery >= least_ug AND ratio_without_blank > 1) <> above AS decided_by_blank,
    recovery <> 1 AND (total_ug - blank_ug >= least_ug AND ratio_without_recovery > 1) <> above AS decided_by_recovery
FROM judged
WHERE decided_by_blank OR decided_by_recovery
