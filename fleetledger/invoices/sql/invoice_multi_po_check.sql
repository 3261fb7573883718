SELECT invoice_id, count(*) FILTER (NOT is_matched) AS unmatched_changes, count(*) FILTER (is_matched) AS matched_changes,
    count(seq) > 0 AS multi_po
FROM (SELECT DISTINCT invoice_id FROM {{current_rows}}) LEFT JOIN {{po_changes}} USING (invoice_id)
GROUP BY invoice_id
