-- Each sample's first moment becomes a run of its own, with the lines that bear on it and were loaded by then.
WITH all_readings AS (
    SELECT * FROM readings
), all_logins AS (
    SELECT DISTINCT * FROM sample_logins
), arrivals AS (
    SELECT run_id, line_no, order_id, c.analyte, min(loaded_at) AS known_at
    FROM clean_register JOIN candidate_readings c USING (run_id, sample_number) JOIN all_readings USING (run_id, row_seq)
    WHERE is_blank IS DISTINCT FROM 1
    GROUP BY ALL
), moments AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY run_id, line_no, known_at) AS moment FROM arrivals
), snapshots AS (
    SELECT DISTINCT * EXCLUDE (analyte) FROM moments
), listed AS MATERIALIZED (
    SELECT moment, known_at, l.* FROM snapshots s JOIN all_logins l USING (run_id)
    WHERE l.line_no = s.line_no OR is_blank = 1 AND l.order_id = s.order_id
), first_states AS (
    WITH sample_logins AS (
        SELECT * EXCLUDE (moment, known_at) REPLACE (moment AS run_id) FROM listed
    ), readings AS (
        SELECT r.* REPLACE (moment AS run_id) FROM listed l JOIN all_readings r
            ON r.run_id = l.run_id AND sample_id = sample_number AND loaded_at <= known_at
        UNION ALL
        SELECT r.* REPLACE (moment AS run_id) FROM snapshots s JOIN all_readings r
            ON r.run_id = s.run_id AND regexp_matches(sample_id, '^(HIGH|QC)') AND loaded_at <= known_at
    )
    SELECT * FROM (${exposed_sample_results})
)
SELECT m.run_id, m.line_no, m.analyte, known_at, a.result AS first_result,
    CASE WHEN a.run_id IS NULL THEN 'absent' WHEN a.result IS NULL THEN 'no_result' WHEN a.not_detected THEN 'not_detected'
         WHEN a.element_tlv_ratio > 1 THEN 'above' ELSE 'detected' END AS first_verdict,
    z.result AS final_result,
    CASE WHEN z.run_id IS NULL THEN 'absent' WHEN z.result IS NULL THEN 'no_result' WHEN z.not_detected THEN 'not_detected'
         WHEN z.element_tlv_ratio > 1 THEN 'above' ELSE 'detected' END AS final_verdict,
    first_verdict <> final_verdict AS overturned
FROM moments m
LEFT JOIN first_states a ON a.run_id = moment AND a.line_no = m.line_no AND a.analyte = m.analyte
LEFT JOIN exposed_sample_results z ON z.run_id = m.run_id AND z.line_no = m.line_no AND z.analyte = m.analyte
