WITH rules AS (SELECT false AS reopens, false AS uses_greatest), wanted AS (FROM invoice_headers)
SELECT invoice_id, region, run_id, sent_status, inv_status_code, payment_flag, payment_date, error_flag, error_desc,
    po_number, area_number, bo, dt, ad, hb, fi, fp, mc2, mt, lt, md, ic, frm_dealer_invoice_amt, sum_of_amounts
FROM {{state_after_extract}}
