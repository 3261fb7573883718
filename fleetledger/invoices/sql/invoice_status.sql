WITH rules AS (SELECT true AS reopens, false AS uses_greatest)
SELECT invoice_id, start_status, outcome, next_status AS sent_status, next_code AS inv_status_code
FROM {{extract_decisions}}
