-- The well-formed records: `cell` lists the required cells in their standard order, `extra` all others.
WITH numbered AS (
    SELECT run_id, kind, required, headers, unnest(body) AS cells, generate_subscripts(body, 1) AS number
    FROM current_inbox_files
    WHERE status = 'ok'
)
SELECT run_id, kind, number,
    list_transform(required, lambda name: nullif(cells[list_position(headers, name)], '')) AS cell,
    list_filter(cells, lambda text, place: NOT list_contains(required, headers[place])) AS extra
FROM numbered
WHERE len(cells) = len(headers)
