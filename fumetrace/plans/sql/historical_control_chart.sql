WITH series AS (
    SELECT *, row_number() OVER so_far AS place, count(*) FILTER (passed) OVER so_far AS n_passed
    FROM instrument_spikes
    WHERE recovery IS NOT NULL
    WINDOW so_far AS (PARTITION BY instrument_id, matrix, analyte ORDER BY measured_at, run_id, row_seq)
), baselines AS (
    SELECT s.run_id, s.row_seq, s.instrument_id, s.matrix, s.analyte, s.recovery, s.passed, s.place,
        CASE WHEN count(b.recovery) >= 5 THEN avg(b.recovery) END AS center_line,
        stddev_samp(b.recovery) AS deviation, coalesce(max(b.place), 0) AS last_passed
    FROM series s LEFT JOIN series b
        ON b.instrument_id = s.instrument_id AND b.matrix = s.matrix AND b.analyte = s.analyte
        AND b.passed AND b.place < s.place AND b.n_passed > s.n_passed - s.passed::INT - 20
    GROUP BY ALL
)
SELECT run_id, row_seq, instrument_id, matrix, analyte, recovery, center_line,
    center_line - 3 * deviation AS lower_limit, center_line + 3 * deviation AS upper_limit,
    recovery < lower_limit OR recovery > upper_limit AS out_of_control,
    CASE WHEN passed THEN 0 ELSE place - last_passed END AS failure_streak
FROM baselines
