SELECT *
FROM clean_readings
WHERE role = 'qc_blank'
