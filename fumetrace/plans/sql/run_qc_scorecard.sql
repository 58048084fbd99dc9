WITH checks AS (
    SELECT run_id, 'line' AS kind, NULL AS flagged, NULL AS no_blank FROM readings
    UNION ALL SELECT run_id, 'high', passed, NULL FROM score_high_standards
    UNION ALL SELECT run_id, 'low', acceptable, NULL FROM low_standard_scores
    UNION ALL SELECT run_id, 'spike', passed, NULL FROM spike_recoveries
    UNION ALL SELECT run_id, 'blank', screen_failed, NULL FROM field_blank_results
    UNION ALL SELECT run_id, 'exposed', NOT qc_passed, blank_ug IS NULL FROM exposed_sample_results
)
SELECT run_id, instrument_id,
    count(*) FILTER (kind = 'high') AS n_high, count(*) FILTER (kind = 'high' AND flagged) AS n_high_passed,
    count(*) FILTER (kind = 'low') AS n_low, count(*) FILTER (kind = 'low' AND flagged) AS n_low_acceptable,
    count(*) FILTER (kind = 'spike') AS n_spikes, count(*) FILTER (kind = 'spike' AND flagged) AS n_spikes_passed,
    count(*) FILTER (kind = 'blank') AS n_field_blanks,
    count(*) FILTER (kind = 'blank' AND flagged) AS n_field_blanks_failed,
    count(*) FILTER (kind = 'exposed') AS n_exposed, count(*) FILTER (kind = 'exposed' AND flagged) AS n_without_qc,
    count(*) FILTER (no_blank) AS n_without_blank
FROM checks LEFT JOIN instrument_runs USING (run_id)
GROUP BY ALL
