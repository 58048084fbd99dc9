SELECT run_id, line_no, sample_number, count(*) AS n_elements, sum(element_tlv_ratio) AS mixture_index,
    first(analyte ORDER BY element_tlv_ratio DESC, analyte) AS leading_analyte, max(element_tlv_ratio) AS leading_ratio,
    CASE WHEN sampling_time > 0 THEN mixture_index * sampling_time / 480 END AS shift_index,
    mixture_index > 1 AND leading_ratio <= 1 AS mixture_only
FROM exposed_sample_results
WHERE units = 'mg/m³' AND NOT not_detected AND element_tlv_ratio > 0
GROUP BY run_id, line_no, sample_number, sampling_time
