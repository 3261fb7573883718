SELECT invoice_id, run_id, sent_status, inv_status_code, error_flag, error_desc, po_number, area_number, sum_of_amounts
FROM {{invoice_extract_run}}
