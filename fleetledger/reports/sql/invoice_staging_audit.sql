WITH counted AS (
    SELECT coalesce(h.invoice_id, l.invoice_id) AS invoice_id, count(h.invoice_id) > 0 AS has_header,
        count(l.is_line) AS staged_rows, count(*) FILTER (l.run_id = h.run_id) AS in_run
    FROM invoice_headers h FULL JOIN (SELECT *, true AS is_line FROM invoice_lines) l ON l.invoice_id = h.invoice_id
    GROUP BY 1
), different AS (SELECT invoice_id, count(*) AS n FROM {{current_rows}} GROUP BY invoice_id)
SELECT invoice_id, staged_rows, coalesce(n, 0) AS current_rows, in_run - current_rows AS repeated_rows,
    staged_rows - in_run AS other_rows,
    CASE WHEN NOT has_header THEN 'no_header' WHEN staged_rows = 0 THEN 'no_lines'
         WHEN current_rows = 0 THEN 'stale_only' ELSE 'ok' END AS finding
FROM counted LEFT JOIN different USING (invoice_id)
