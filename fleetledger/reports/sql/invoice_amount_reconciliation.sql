WITH staged AS {{current_rows}},
discounts AS (
    SELECT invoice_id, min(discount) AS discount FROM staged WHERE line_type IS DISTINCT FROM 'TAX'
    GROUP BY invoice_id, line_number
), sums AS (
    SELECT h.*,
        (SELECT coalesce(sum(amount), 0) FROM staged r WHERE r.invoice_id = h.invoice_id AND line_type IS DISTINCT FROM 'TAX')
            + (SELECT coalesce(sum(discount), 0) FROM discounts d WHERE d.invoice_id = h.invoice_id) AS line_total,
        (SELECT coalesce(sum(amount), 0) FROM staged r WHERE r.invoice_id = h.invoice_id AND line_type = 'TAX') AS tax_total
    FROM invoice_headers h
)
SELECT invoice_id, line_total, tax_total, dealer_invoice_amt - line_total AS amount_gap,
    coalesce(service_vehicle_tax_amt, 0) - tax_total AS tax_gap,
    CASE WHEN invoice_id NOT IN (SELECT invoice_id FROM staged) THEN 'no_lines'
         WHEN dealer_invoice_amt IS NULL THEN 'no_amount'
         WHEN amount_gap = 0 AND tax_gap = 0 THEN 'balanced' ELSE 'unbalanced' END AS finding
FROM sums
