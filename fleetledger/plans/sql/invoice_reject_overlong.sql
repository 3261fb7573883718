WITH unstored AS (FROM invoice_headers ANTI JOIN extract_state USING (invoice_id)),
staged AS {{current_rows}},
measured(invoice_id, column_name, max_width, content) AS (
    SELECT invoice_id, 'invoice_date', 10, invoice_date FROM unstored
    UNION ALL SELECT invoice_id, 'inv_type', 25, inv_type FROM unstored
    UNION ALL SELECT invoice_id, 'segment1', 30, segment1 FROM unstored
    UNION ALL SELECT invoice_id, 'plate_number', 40, plate_number FROM unstored
    UNION ALL SELECT invoice_id, 'tag', 5, tag FROM staged
    UNION ALL SELECT invoice_id, 'conv_po_num', 20, conv_po_num FROM staged
)
SELECT invoice_id, column_name, max_width, max(length(content))::INTEGER AS longest
FROM measured
WHERE length(content) > max_width
GROUP BY ALL
