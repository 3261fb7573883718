SELECT h.invoice_id, count(l.invoice_id) AS on_time_rows, coalesce(sum(l.amount), 0) AS amount,
    max(l.creation_date) AS last_line_at, count(l.invoice_id) = 0 AS missing_lines
FROM invoice_headers h
LEFT JOIN invoice_lines l
    ON l.invoice_id = h.invoice_id AND l.run_id = h.run_id
    AND l.creation_date BETWEEN h.creation_date - INTERVAL 1 HOUR AND h.creation_date + INTERVAL 6 HOUR
WHERE h.creation_date IS NOT NULL
GROUP BY h.invoice_id
