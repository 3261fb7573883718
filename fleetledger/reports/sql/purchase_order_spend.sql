WITH billed_rows AS (
    SELECT r.po_header_id, invoice_id, vin, payment, cancel_flag, coalesce(amount, 0) AS amount,
        sum(coalesce(amount, 0)) OVER (PARTITION BY r.po_header_id, invoice_id) AS share
    FROM {{current_rows}} r JOIN invoice_headers USING (invoice_id)
    WHERE r.po_header_id IS NOT NULL
)
SELECT po_header_id, count(DISTINCT invoice_id) AS invoices, count(DISTINCT vin) AS vehicles, sum(amount) AS billed,
    sum(if(payment = 'Y', amount, 0)) AS paid, sum(if(cancel_flag = 'Y', amount, 0)) AS cancelled,
    first(invoice_id ORDER BY share DESC, invoice_id) AS top_invoice_id
FROM billed_rows
GROUP BY po_header_id
