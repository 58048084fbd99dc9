SELECT analyte, units,
    (row_number() OVER (PARTITION BY analyte, units ORDER BY result DESC, sample_number))::INT AS place,
    sample_number, run_id, result
FROM latest_sample_results
WHERE NOT not_detected AND result > 0
QUALIFY place <= 20
