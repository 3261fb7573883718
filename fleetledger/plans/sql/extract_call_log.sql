WITH paged AS (
    SELECT h.region, h.run_id, n.sent_status,
        (row_number() OVER (PARTITION BY h.region, h.run_id ORDER BY h.invoice_id) - 1) // 100 * 100 AS page_offset,
        (SELECT count(*) FROM invoice_lines l WHERE l.invoice_id = h.invoice_id AND l.run_id = h.run_id) AS lines,
        h.invoice_id NOT IN (SELECT invoice_id FROM {{invoice_reject_overlong}}) AS fits,
        h.invoice_id NOT IN (SELECT invoice_id FROM extract_state) AS is_new
    FROM invoice_headers h LEFT JOIN {{invoice_extract_run}} n ON n.invoice_id = h.invoice_id
    WHERE h.region IS NOT NULL AND h.run_id IS NOT NULL
)
SELECT region, run_id, page_offset, count(*) AS invoices, sum(lines)::BIGINT AS line_rows,
    count(*) FILTER (NOT fits) AS rejected,
    count(*) FILTER (fits AND is_new) AS inserted,
    count(*) FILTER (fits AND sent_status = 'Sent') AS sent,
    count(*) FILTER (fits AND sent_status = 'Paid') AS paid,
    count(*) FILTER (fits AND sent_status = 'Error') AS errors,
    count(*) FILTER (fits AND sent_status = 'Manual') AS manual,
    count(*) FILTER (fits AND coalesce(sent_status, '') NOT IN ('Sent', 'Paid', 'Error', 'Manual')) AS pending
FROM paged
GROUP BY region, run_id, page_offset
