SELECT h.invoice_id, if(staged_at IS NULL, h.payment, u.payment) AS payment,
    if(staged_at IS NULL, h.check_date, u.check_date) AS check_date, staged_at AS updated_at
FROM invoice_headers h
LEFT JOIN payment_updates u ON u.invoice_id = h.invoice_id AND staged_at > coalesce(h.creation_date, '-infinity')
QUALIFY row_number() OVER (
    PARTITION BY h.invoice_id ORDER BY staged_at DESC, u.payment DESC NULLS LAST, u.check_date DESC NULLS LAST) = 1
