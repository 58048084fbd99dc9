SELECT DISTINCT run_id, line_no, order_id,
    CASE WHEN sample_details_method NOT IN ('', 'N/A', 'NA', 'NaN') THEN sample_details_method END AS method,
    CASE WHEN sample_number NOT IN ('', 'N/A', 'NA', 'NaN') THEN sample_number END AS sample_number,
    CASE WHEN customer_sample_number NOT IN ('', 'N/A', 'NA', 'NaN') THEN customer_sample_number END
        AS customer_sample_number,
    CASE WHEN test NOT IN ('', 'N/A', 'NA', 'NaN') THEN test END AS requested_test,
    is_blank,
    CASE WHEN matrix NOT IN ('', 'N/A', 'NA', 'NaN') THEN matrix END AS matrix,
    CASE WHEN blank_corrected NOT IN ('', 'N/A', 'NA', 'NaN') THEN blank_corrected END AS blank_corrected,
    CASE WHEN isfinite(volume) THEN volume END AS air_volume,
    CASE WHEN isfinite(sampling_time) THEN sampling_time END AS sampling_time
FROM sample_logins
