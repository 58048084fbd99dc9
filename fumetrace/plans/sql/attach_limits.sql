SELECT run_id, line_no, analyte, matrix, loq, tlv
FROM sample_masses
