WITH results AS (
    SELECT * FROM exposed_sample_results WHERE result IS NOT NULL
), standards AS (
    SELECT * FROM score_high_standards
    QUALIFY row_number() OVER (PARTITION BY run_id, analyte ORDER BY worth DESC, row_seq) = 1
), backed AS (
    SELECT run_id, line_no, analyte, matrix AS qc_matrix, row_seq
    FROM results JOIN spike_recoveries USING (run_id, matrix, analyte) WHERE passed
), uses AS (
    SELECT run_id, line_no, analyte, row_seq, 'reading' AS used_as
    FROM results JOIN chosen_readings USING (run_id, sample_number, analyte)
    UNION
    SELECT run_id, line_no, analyte, row_seq, 'field_blank'
    FROM results JOIN chosen_field_blanks USING (run_id, order_id, matrix, analyte)
    JOIN chosen_readings c USING (run_id, analyte) WHERE c.sample_number = blank_sample_number
    UNION
    SELECT run_id, line_no, analyte, row_seq, 'ceiling' FROM results JOIN standards USING (run_id, analyte)
    UNION
    SELECT run_id, line_no, analyte, row_seq, 'spike' FROM backed
    UNION
    SELECT run_id, line_no, analyte, first_row_seq, 'qc_blank'
    FROM backed JOIN first_qc_blanks USING (run_id, analyte, qc_matrix)
)
SELECT run_id, row_seq, used_as, sample_id, analyte, count(*) AS n_results, count(DISTINCT order_id) AS n_orders,
    count(*) FILTER (NOT not_detected AND element_tlv_ratio > 1) AS n_above
FROM uses JOIN results USING (run_id, line_no, analyte) JOIN clean_readings USING (run_id, row_seq, analyte)
GROUP BY ALL
