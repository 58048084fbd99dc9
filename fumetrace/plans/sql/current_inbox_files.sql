-- Each run's current export and register, split into records and cells, with their status.
WITH latest AS (
    SELECT run_id, kind, file_id, regexp_replace(content, '^\x{FEFF}', '') AS text,
        CASE kind WHEN 'export' THEN
            ['Sample ID', 'Analyte Name', 'Wavelength', 'Conc (Calib)', 'Diluted To Vol.', 'Sample Prep Vol.',
             'Description']
        ELSE
            ['OrderID', 'SampleDetails.Method', 'Modified', 'SampleNumber', 'CustomerSampleNumber', 'Test', 'IsBlank',
             'Matrix', 'Blank_Corrected', 'Volume', 'SamplingTime']
        END AS required
    FROM inbox_files
    WHERE kind IN ('export', 'register')
    QUALIFY row_number() OVER (PARTITION BY run_id, kind ORDER BY arrived_at DESC, file_id DESC) = 1
), parsed AS (
    SELECT *, list_transform(regexp_extract_all(text, '(?:"[^"]*"?|[^"\r\n])+'), lambda record:
        list_transform(regexp_extract_all(',' || record, ',((?:"[^"]*"?|[^",])*)', 1), lambda cell:
            CASE WHEN cell LIKE '"%' THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')
                 ELSE cell END)) AS records
    FROM latest
)
SELECT run_id, kind, file_id, required, records[1] AS headers, records[2:] AS body,
    CASE WHEN text IS NULL OR regexp_full_match(text, '[ \t\n\r\f\v]*') THEN 'empty'
         WHEN list_unique(headers) < len(headers) OR NOT list_has_all(headers, required) THEN 'bad_header'
         ELSE 'ok' END AS status
FROM parsed
