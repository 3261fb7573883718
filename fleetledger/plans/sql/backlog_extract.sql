WITH rules AS (SELECT true AS reopens, false AS uses_greatest), wanted AS {{backlog_reprocess}}
SELECT invoice_id, region, run_id, sent_status, inv_status_code, payment_flag, payment_date, error_flag, error_desc,
    po_number, area_number, sum_of_amounts
FROM {{state_after_extract}}
