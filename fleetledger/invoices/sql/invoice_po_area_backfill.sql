WITH found AS (
    SELECT h.invoice_id,
        count(DISTINCT po_segment1) FILTER (line_type = 'ITEM') AS po_count, count(DISTINCT lookup_code) AS area_count,
        max(po_segment1) FILTER (line_type = 'ITEM') AS max_po, max(lookup_code) AS max_area
    FROM invoice_headers h LEFT JOIN invoice_lines l ON l.invoice_id = h.invoice_id
    GROUP BY h.invoice_id
)
SELECT invoice_id, po_count, area_count,
    if(po_count = 1 AND area_count = 1, max_po, NULL) AS single_po,
    if(po_count = 1 AND area_count = 1, max_area, NULL) AS single_area, max_po, max_area
FROM found
