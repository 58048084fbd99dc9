WITH steps AS (
    SELECT *, epoch_us(measured_at) - lag(epoch_us(measured_at)) OVER (PARTITION BY run_id ORDER BY row_seq) AS step
    FROM (SELECT DISTINCT run_id, row_seq, measured_at FROM readings)
), cut AS (
    SELECT *, max(if(step BETWEEN 0 AND 1800000000, NULL, row_seq)) OVER (PARTITION BY run_id ORDER BY row_seq)
        AS first_row_seq
    FROM steps
), stretches AS (
    SELECT run_id, first_row_seq, max(row_seq) AS last_row_seq, instrument_id, min(measured_at) AS stretch_start,
        max(measured_at) AS stretch_end, count(*) AS n_readings, greatest(-min(step), 0) / 1e6 AS set_back_seconds
    FROM cut LEFT JOIN instrument_runs USING (run_id) GROUP BY ALL
), shared AS (
    SELECT a.run_id, a.first_row_seq, b.run_id AS other, epoch_us(greatest(a.stretch_start, b.stretch_start)) AS low,
        epoch_us(least(a.stretch_end, b.stretch_end)) AS high
    FROM stretches a JOIN stretches b USING (instrument_id) WHERE a.run_id != b.run_id AND low < high
), covered AS (
    SELECT *, max(high) OVER (PARTITION BY run_id, first_row_seq ORDER BY low
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM shared
), totals AS (
    SELECT run_id, first_row_seq, count(DISTINCT other) AS n, sum(greatest(high - greatest(low, reach), 0)) AS micros
    FROM covered GROUP BY ALL
)
SELECT stretches.*, coalesce(n, 0) AS n_overlapping_runs, coalesce(micros / 1e6, 0) AS overlap_seconds
FROM stretches LEFT JOIN totals USING (run_id, first_row_seq)
