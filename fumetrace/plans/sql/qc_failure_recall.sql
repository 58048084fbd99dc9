WITH series AS (
    SELECT *, lag(measured_at) OVER w AS previous_at, lead(measured_at) OVER w AS next_at,
        row_number() OVER w AS place, sum(passed::INT) OVER w AS n_passed
    FROM instrument_spikes
    WHERE recovery IS NOT NULL
    WINDOW w AS (PARTITION BY instrument_id, matrix, analyte ORDER BY measured_at, run_id, row_seq)
), episodes AS (
    SELECT instrument_id, matrix, analyte, first(previous_at ORDER BY place) AS suspect_from,
        last(next_at ORDER BY place) AS suspect_to, count(*) AS n_failed
    FROM series
    WHERE NOT passed
    GROUP BY instrument_id, matrix, analyte, n_passed
    HAVING n_failed >= 2
)
SELECT run_id, line_no, analyte, order_id, sample_number, instrument_id, matrix, measured_at, result, qc_passed,
    suspect_from, suspect_to, n_failed
FROM exposed_sample_results JOIN instrument_runs USING (run_id) JOIN episodes USING (instrument_id, matrix, analyte)
WHERE result IS NOT NULL AND coalesce(measured_at >= suspect_from, true) AND coalesce(measured_at < suspect_to, true)
