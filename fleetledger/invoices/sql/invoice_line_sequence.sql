SELECT invoice_id, seq, line_number, po_distribution_id, ccid, amount, discount, tag, line_type, starts_line
FROM {{current_rows}}
