SELECT run_id, sample_number, count(*) AS n_analytes, string_agg(analyte, ',' ORDER BY analyte) AS analytes,
    max(needed_dilution) AS needed_dilution
FROM over_range_readings
GROUP BY ALL
