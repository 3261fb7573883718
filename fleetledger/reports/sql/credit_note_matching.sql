WITH undated AS (FROM invoice_headers), dated AS {{dated_invoices}},
pairs AS (
    SELECT c.invoice_id AS credit_id, c.invoice_day, c.dealer_invoice_amt AS credit, p.invoice_id AS matched_id,
        p.dealer_invoice_amt AS price, (c.invoice_day - p.invoice_day)::INTEGER AS days_after
    FROM dated c
    LEFT JOIN dated p
        ON p.dealer_invoice_amt > 0 AND p.vendor_id = c.vendor_id AND p.vin = c.vin AND p.invoice_day <= c.invoice_day
    WHERE c.dealer_invoice_amt < 0
    QUALIFY row_number() OVER (PARTITION BY c.invoice_id ORDER BY p.invoice_day DESC, p.invoice_id DESC) = 1
)
SELECT credit_id, matched_id, days_after,
    price + sum(credit) OVER (PARTITION BY matched_id ORDER BY invoice_day, credit_id) AS remaining
FROM pairs
