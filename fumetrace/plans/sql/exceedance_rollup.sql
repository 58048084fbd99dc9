SELECT coalesce(month, 'ALL') AS year_month, coalesce(r.units, 'ALL') AS units, coalesce(r.analyte, 'ALL') AS analyte,
    count(*) AS n_results, count(DISTINCT order_id) AS n_orders, count(*) FILTER (NOT not_detected) AS n_detected,
    count(*) FILTER (NOT not_detected AND element_tlv_ratio > 1) AS n_above, n_above / n_results AS above_share
FROM (SELECT *, strftime(measured_at, '%Y-%m') AS month FROM exposed_sample_results) r
WHERE element_tlv_ratio IS NOT NULL
GROUP BY CUBE (month, r.units, r.analyte)
HAVING n_results > 0
