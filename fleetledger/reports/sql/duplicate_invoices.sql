WITH cleaned AS (
    SELECT *, upper(regexp_replace(invoice_number, '[^A-Za-z0-9]', '', 'g')) AS clean_number FROM invoice_headers
)
SELECT invoice_id, vendor_id, clean_number, min(invoice_id) OVER w AS original_id, count(*) OVER w AS copies,
    count(*) FILTER (payment IN ('Y', 'P')) OVER w AS paid_copies
FROM cleaned
WHERE vendor_id IS NOT NULL AND dealer_invoice_amt > 0 AND clean_number <> ''
WINDOW w AS (PARTITION BY vendor_id, dealer_invoice_amt, clean_number)
QUALIFY copies > 1
