-- The extract state after one pass. The enclosing statement defines the one-row table `rules` and
-- the table `wanted` of the invoice ids to consider.
WITH decided AS (
    FROM {{extract_decisions}}
    SEMI JOIN wanted USING (invoice_id)
    ANTI JOIN {{invoice_reject_overlong}} USING (invoice_id)
), filled AS (
    SELECT d.invoice_id, uses_greatest, next_status, next_code AS inv_status_code,
        outcome = 'passed' AND reads_lines AS stores_totals,
        NOT was_stored OR ((is_reset OR given_status IS NOT NULL) AND s.region = h.region) AS touched,
        EXISTS (FROM invoice_lines l WHERE l.invoice_id = h.invoice_id AND l.run_id = h.run_id) AS has_lines,
        if(was_stored, s.region, h.region) AS region,
        if(NOT was_stored OR is_reset OR (given_status = 'Paid' AND start_status = 'Sent'), h.run_id, s.run_id) AS run_id,
        if(NOT was_stored OR given_status = 'Paid', h.payment, s.payment_flag) AS payment_flag,
        if(NOT was_stored OR given_status = 'Paid', h.check_date, s.payment_date) AS payment_date,
        CASE WHEN fault IS NOT NULL THEN 'Y' WHEN was_stored THEN s.error_flag ELSE 'N' END AS error_flag,
        coalesce(fault, if(is_reset, NULL, s.error_desc)) AS error_text,
        coalesce(if(uses_greatest, max_po, single_po), if(stores_totals, a.po_number, s.po_number)) AS po_number,
        coalesce(
            if(uses_greatest, max_area, single_area),
            CASE WHEN stores_totals THEN coalesce(a.area_number, '00000') WHEN outcome = 'line_error' THEN a.area_number END,
            s.area_number) AS area_number
    FROM decided d
    JOIN invoice_headers h ON h.invoice_id = d.invoice_id
    JOIN {{invoice_line_attributes}} a ON a.invoice_id = d.invoice_id
    JOIN {{invoice_po_area_backfill}} b ON b.invoice_id = d.invoice_id
    LEFT JOIN extract_state s ON s.invoice_id = d.invoice_id
), swept AS (
    SELECT *, CASE
        WHEN NOT coalesce(touched AND error_flag <> 'Y', false) THEN NULL
        WHEN NOT has_lines THEN 'No Lines Data imported to ATP tables'
        WHEN po_number IS NULL OR po_number LIKE '0000%' THEN concat(error_text, if(uses_greatest, ' ', ''), 'PO Number Missing')
        WHEN area_number IS NULL OR area_number = '00000' THEN 'Area Number Missing' END AS gap
    FROM filled
), statuses AS (
    SELECT invoice_id, region, run_id, if(gap IS NULL, next_status, NULL) AS sent_status, inv_status_code,
        payment_flag, payment_date, error_flag, coalesce(gap, error_text) AS error_desc, po_number, area_number
    FROM swept
    UNION ALL
    SELECT invoice_id, region, run_id, sent_status, inv_status_code,
        payment_flag, payment_date, error_flag, error_desc, po_number, area_number
    FROM extract_state ANTI JOIN swept USING (invoice_id)
), totalled AS (SELECT invoice_id FROM filled WHERE stores_totals),
amounts AS (
    SELECT * EXCLUDE (unmapped_rows) REPLACE (abs(ic) AS ic)
    FROM totalled JOIN {{invoice_bucket_totals}} USING (invoice_id) JOIN {{invoice_encode_amounts}} USING (invoice_id)
    UNION ALL BY NAME
    SELECT invoice_id, bo, dt, ad, hb, fi, fp, mc2, mt, lt, md, ic FROM extract_state ANTI JOIN totalled USING (invoice_id)
)
SELECT * FROM statuses LEFT JOIN amounts USING (invoice_id)
