SELECT run_id, line_no, matrix, CASE WHEN matrix = 'Wipe' THEN 'LOQ_wipe' ELSE 'LOQ_filter' END AS loq_type,
    CASE WHEN matrix = 'Wipe' THEN 'TLV_wipe' ELSE 'TLV_filter' END AS tlv_type
FROM clean_register
