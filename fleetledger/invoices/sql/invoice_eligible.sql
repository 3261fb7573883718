SELECT h.invoice_id, h.region, h.run_id, s.invoice_id IS NOT NULL AS was_stored, sent_status AS stored_status,
    coalesce(sent_status IN ('Paid', 'Manual'), false) AS reopened, if(reopened, NULL, sent_status) AS start_status
FROM invoice_headers h LEFT JOIN extract_state s ON s.invoice_id = h.invoice_id
WHERE h.region IS NOT NULL AND h.run_id IS NOT NULL
