WITH last_rows AS (
    SELECT invoice_id,
        last(interface_source_code ORDER BY seq) FILTER (is_matched) AS source_code,
        last(conv_po_num ORDER BY seq) FILTER (NOT is_matched) AS po,
        last(lookup_code ORDER BY seq) AS area_number
    FROM {{current_rows}} WHERE active GROUP BY invoice_id
)
SELECT invoice_id, source_code,
    if(regexp_full_match(source_code, '[Aa][Rr][Ii][Bb][Aa]'), nullif(po[3:], ''), po) AS po_number, area_number
FROM invoice_headers LEFT JOIN last_rows USING (invoice_id)
