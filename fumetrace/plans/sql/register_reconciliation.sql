WITH listed AS (
    SELECT run_id, sample_number, count(*) AS listings FROM clean_register WHERE sample_number IS NOT NULL GROUP BY ALL
), measured AS (
    SELECT run_id, sample_id AS sample_number, count(*) AS lines FROM clean_readings WHERE role = 'sample' GROUP BY ALL
), findings AS (
    SELECT run_id, sample_number,
        CASE WHEN listings IS NULL THEN 'not_registered' WHEN lines IS NULL THEN 'not_measured'
             WHEN listings > 1 THEN 'registered_again' END AS finding,
        coalesce(listings, 0) AS n_lines, coalesce(lines, 0) AS n_readings,
        nullif(regexp_replace(sample_number, '[^0-9]', '', 'g'), '') AS digits
    FROM listed FULL JOIN measured USING (run_id, sample_number)
)
SELECT * EXCLUDE (digits), (
    SELECT min(o.sample_number) FROM findings o
    WHERE f.finding = 'not_registered' AND o.finding = 'not_measured' AND o.run_id = f.run_id AND o.digits = f.digits
) AS suggested_number
FROM findings f
WHERE finding IS NOT NULL
