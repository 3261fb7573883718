WITH RECURSIVE billings AS (
    SELECT DISTINCT invoice_id, po_header_id FROM invoice_lines WHERE invoice_id IS NOT NULL AND po_header_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.po_header_id, b.po_header_id AS other FROM billings a JOIN billings b USING (invoice_id)
), reach(po_header_id, other) AS (
    FROM links
    UNION
    SELECT reach.po_header_id, links.other FROM reach JOIN links ON links.po_header_id = reach.other
)
SELECT reach.po_header_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_orders,
    count(DISTINCT invoice_id) AS cluster_invoices
FROM reach JOIN billings ON billings.po_header_id = other
GROUP BY reach.po_header_id
