SELECT *
FROM clean_readings
WHERE role = 'low'
