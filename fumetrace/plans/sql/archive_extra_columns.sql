WITH readings AS (
    SELECT * REPLACE (CASE WHEN extra_cells_filled THEN wavelength END AS wavelength),
        NULL::TIMESTAMP AS measured_at, NULL::TIMESTAMP AS loaded_at
    FROM load_export_files
), sample_logins AS (
    SELECT * FROM load_register_files
), numbered AS (
    SELECT run_id, kind, required, headers, unnest(body) AS cells, generate_subscripts(body, 1) AS number
    FROM current_inbox_files
), named AS (
    SELECT run_id, kind, number, required, unnest(headers) AS header, unnest(cells) AS text FROM numbered
)
SELECT r.run_id, line_no, analyte, is_compound, test_name, kind AS file_kind, header,
    CASE WHEN text NOT IN ('', 'N/A', 'NA', 'NaN') THEN text END AS cell
FROM (${exposure_report}) r
JOIN (${chosen_readings}) USING (run_id, sample_number, analyte)
JOIN named ON named.run_id = r.run_id AND number = CASE kind WHEN 'export' THEN row_seq ELSE line_no END
WHERE NOT list_contains(required, header)
