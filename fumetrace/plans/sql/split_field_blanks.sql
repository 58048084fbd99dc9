SELECT run_id, line_no, is_blank, CASE WHEN is_blank = 1 THEN 'blank' ELSE 'exposed' END AS treated_as
FROM clean_register
