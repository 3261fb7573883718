-- The active rows that name another PO than the row before them in their sequence.
SELECT invoice_id, seq, is_matched
FROM {{current_rows}}
WHERE active
WINDOW w AS (PARTITION BY invoice_id, is_matched ORDER BY seq)
QUALIFY if(is_matched, po_header_id <> lag(po_header_id) OVER w, conv_po_num <> lag(conv_po_num) OVER w)
