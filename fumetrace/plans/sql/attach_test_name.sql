SELECT run_id, line_no, analyte, test_name
FROM sample_masses
