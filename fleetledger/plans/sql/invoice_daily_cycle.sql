-- Each step reads the result of the one before under the name of the table that it changed.
WITH merged AS (
    SELECT h.* REPLACE (u.payment AS payment, u.check_date AS check_date)
    FROM invoice_headers h JOIN {{header_payment_upsert}} u ON u.invoice_id = h.invoice_id
), extracted AS (
    SELECT n.*, if(s.invoice_id IS NULL, h.dealer_invoice_amt, s.dealer_invoice_amt) AS dealer_invoice_amt
    FROM (WITH invoice_headers AS (FROM merged) FROM {{invoice_extract_run}}) n
    LEFT JOIN extract_state s ON s.invoice_id = n.invoice_id
    LEFT JOIN merged h ON h.invoice_id = n.invoice_id
)
SELECT * FROM (WITH extract_state AS (FROM extracted) FROM {{invoice_outbound_files}})
