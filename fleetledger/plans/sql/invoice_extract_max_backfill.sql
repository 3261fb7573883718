WITH rules AS (SELECT false AS reopens, true AS uses_greatest), wanted AS (FROM invoice_headers)
SELECT invoice_id, region, run_id, sent_status, inv_status_code, payment_flag, payment_date, error_flag, error_desc,
    po_number, area_number, sum_of_amounts
FROM {{state_after_extract}}
