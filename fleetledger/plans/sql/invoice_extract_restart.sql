SELECT n.region, s.invoice_id IS NOT NULL AS was_stored, s.sent_status AS old_status, n.sent_status AS new_status,
    count(*) AS invoices, count(*) FILTER (n.error_flag = 'Y') AS flagged,
    coalesce(sum(if(s.invoice_id IS NULL, h.dealer_invoice_amt, s.dealer_invoice_amt)), 0) AS amount
FROM {{invoice_extract_run}} n
LEFT JOIN extract_state s ON s.invoice_id = n.invoice_id
LEFT JOIN invoice_headers h ON h.invoice_id = n.invoice_id
GROUP BY ALL
