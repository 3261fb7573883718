-- Each header's distinct current rows in line order, with the facts that the checks share.
WITH different AS (
    SELECT DISTINCT l.* EXCLUDE (creation_date, created_by, last_update_date, last_updated_by, last_update_login, run_id)
    FROM invoice_lines l JOIN invoice_headers h ON h.invoice_id = l.invoice_id AND h.run_id = l.run_id
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id
        ORDER BY line_number, po_distribution_id, ccid, amount, discount, tag, inv_line_type, conv_po_num, org_id,
            line_type, segment5, segment6, segment1, po_header_id, po_segment1, cancel_flag, interface_source_code,
            lookup_code) AS seq
    FROM different
), companies AS (
    SELECT invoice_id, arg_min(org_id, seq) AS first_org, arg_min(segment1, seq) AS first_code
    FROM numbered WHERE org_id IS NOT NULL AND segment1 IS NOT NULL GROUP BY invoice_id
)
SELECT *,
    coalesce(line_number <> lag(line_number, 1, 0) OVER (PARTITION BY invoice_id ORDER BY seq), false) AS starts_line,
    NOT coalesce(org_id = first_org AND segment1 = first_code, false) AS mismatch,
    coalesce(org_id = first_org AND segment1 = first_code AND line_type <> 'TAX', false) AS active,
    coalesce(tag IN ('AD', 'BO', 'DT', 'FI', 'FP', 'HB', 'IC', 'LT', 'MC2', 'MD', 'MT'), false) AS mapped,
    po_distribution_id IS NOT NULL AS is_matched
FROM numbered LEFT JOIN companies USING (invoice_id)
