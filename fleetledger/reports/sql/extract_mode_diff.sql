SELECT coalesce(a.invoice_id, b.invoice_id) AS invoice_id, a.sent_status AS reprocess_status, b.sent_status AS strict_status,
    if(a.invoice_id IS NULL OR b.invoice_id IS NULL, 'row', concat_ws(',',
        if(a.sent_status IS DISTINCT FROM b.sent_status, 'sent_status', NULL),
        if(a.error_desc IS DISTINCT FROM b.error_desc, 'error_desc', NULL),
        if(a.po_number IS DISTINCT FROM b.po_number, 'po_number', NULL),
        if(a.area_number IS DISTINCT FROM b.area_number, 'area_number', NULL),
        if(a.bo IS DISTINCT FROM b.bo, 'bo', NULL))) AS differences
FROM {{invoice_extract_run}} a FULL JOIN {{invoice_extract_strict}} b ON a.invoice_id = b.invoice_id
WHERE differences <> ''
