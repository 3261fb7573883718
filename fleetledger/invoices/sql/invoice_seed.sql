WITH eligible AS {{invoice_eligible}},
restarted AS (SELECT invoice_id, run_id AS new_run FROM eligible WHERE was_stored AND start_status IS NULL),
seeded AS (
    SELECT invoice_id, 'inserted' AS change, invoice_number, invoice_date, dealer_invoice_amt, segment1 AS vendor_number,
        org_name AS organization, vin, region, payment AS payment_flag, check_date AS payment_date, 'N' AS error_flag,
        run_id, TIMESTAMP '2024-07-01' AS creation_date, -1 AS created_by, TIMESTAMP '2024-07-01' AS last_update_date
    FROM invoice_headers WHERE invoice_id IN (SELECT invoice_id FROM eligible WHERE NOT was_stored)
    UNION ALL BY NAME
    SELECT * REPLACE ('N' AS sent_status, NULL AS error_desc, new_run AS run_id, TIMESTAMP '2024-07-01' AS last_update_date),
        'reset' AS change
    FROM extract_state JOIN restarted USING (invoice_id)
    UNION ALL BY NAME
    SELECT *, 'kept' AS change FROM extract_state ANTI JOIN restarted USING (invoice_id)
)
SELECT invoice_id, change, invoice_number, invoice_date, dealer_invoice_amt, vendor_number, organization, vin, region,
    payment_flag, payment_date, sent_status, error_flag, error_desc, run_id, creation_date, created_by, last_update_date
FROM seeded
