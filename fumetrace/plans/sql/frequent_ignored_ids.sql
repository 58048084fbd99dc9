SELECT sample_id, count(*) AS n_readings, (sum(count(*)) OVER ())::BIGINT AS n_ignored
FROM clean_readings
WHERE role = 'other' AND sample_id IS NOT NULL
GROUP BY sample_id
QUALIFY n_readings * 1000 >= n_ignored
