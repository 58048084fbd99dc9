SELECT run_id, order_id, analyte, units, count(*) AS n_results, count(*) FILTER (NOT not_detected) AS n_detected,
    count(*) FILTER (NOT not_detected AND element_tlv_ratio > 1) AS n_above,
    max(result) AS max_result, avg(result) AS mean_result,
    exp(avg(ln(result))) AS geometric_mean, exp(stddev_samp(ln(result))) AS geometric_sd,
    sum(result * sampling_time) FILTER (sampling_time > 0) / sum(sampling_time) FILTER (sampling_time > 0)
        AS time_weighted_mean
FROM exposed_sample_results
WHERE result > 0
GROUP BY ALL
