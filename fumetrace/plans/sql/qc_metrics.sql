SELECT run_id, line_no, analyte, recovery, qc_uncertainty, qc_bias, qc_passed
FROM sample_masses
