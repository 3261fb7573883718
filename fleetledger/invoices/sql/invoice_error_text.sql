-- Each fault is an instruction, applied in line order: '+' appends, '=' replaces, '?' fills an empty text.
WITH named AS (
    SELECT invoice_id, concat('Invoice number ', invoice_number, '  Organization id ', org_id) AS invoice
    FROM invoice_headers
), faults AS (
    SELECT r.invoice_id, r.seq,
        CASE WHEN mismatch THEN '+;distribution lines having different company code for ' || invoice
             WHEN c.seq IS NOT NULL THEN '=' || invoice || if(r.is_matched, '--', '---') || 'Matched with multiple PO '
             WHEN active AND NOT mapped THEN '?;Bucket code not found in bucket mapping table.' END AS fault
    FROM {{current_rows}} r
    JOIN named USING (invoice_id)
    LEFT JOIN {{po_changes}} c ON c.invoice_id = r.invoice_id AND c.seq = r.seq
)
SELECT invoice_id, list_reduce(
    list_prepend('', list(fault ORDER BY seq)),
    lambda so_far, step: left(CASE WHEN step[1] = '+' THEN so_far || step[2:]
                                   WHEN step[1] = '=' OR so_far = '' THEN step[2:]
                                   ELSE so_far END, 2000)) AS error_desc
FROM faults
WHERE fault IS NOT NULL
GROUP BY invoice_id
