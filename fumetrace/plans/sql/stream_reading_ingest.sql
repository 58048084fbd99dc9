SELECT loaded_at::DATE AS load_date, role, count(*) AS n_readings, count(DISTINCT run_id) AS n_runs,
    count(*) - count(total_ug) AS n_without_mass,
    count(*) FILTER (loaded_at > measured_at + INTERVAL 24 HOUR) AS n_late
FROM clean_readings
GROUP BY ALL
