WITH judged AS (
    SELECT s.*,
        CASE WHEN NOT EXISTS (FROM invoice_lines l WHERE l.invoice_id = h.invoice_id AND l.run_id = h.run_id) THEN 'no_lines'
             WHEN po_number IS NULL OR po_number LIKE '0000%' THEN 'no_po'
             WHEN area_number IS NULL OR area_number = '00000' THEN 'no_area' END AS problem
    FROM extract_state s JOIN invoice_headers h ON h.invoice_id = s.invoice_id
    WHERE error_flag <> 'Y' AND h.region IS NOT NULL AND h.run_id IS NOT NULL
)
SELECT invoice_id, problem, if(problem IS NULL, sent_status, NULL) AS sent_status, error_flag,
    CASE problem WHEN 'no_lines' THEN 'No Lines Data imported to ATP tables'
                 WHEN 'no_po' THEN concat(error_desc, 'PO Number Missing')
                 WHEN 'no_area' THEN 'Area Number Missing' ELSE error_desc END AS error_desc
FROM judged
