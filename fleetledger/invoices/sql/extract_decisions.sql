-- The outcome and status of each selected header. The enclosing statement defines the one-row table `rules`.
WITH selected AS (
    SELECT h.invoice_id, h.payment, s.invoice_id IS NOT NULL AS was_stored, s.inv_status_code AS stored_code, rules.*,
        if(s.sent_status IN ('Paid', 'Manual'), NULL, s.sent_status) AS start_status
    FROM rules, invoice_headers h LEFT JOIN extract_state s ON s.invoice_id = h.invoice_id
    WHERE h.region IS NOT NULL AND if(
        reopens, h.run_id IS NOT NULL,
        s.sent_status IS NULL OR (s.sent_status NOT IN ('Paid', 'Manual') AND h.run_id IS NOT NULL))
), judged AS (
    SELECT selected.*, start_status IS NULL OR start_status IN ('N', 'Error') AS reads_lines,
        CASE WHEN start_status = 'Error' AND payment = 'N' THEN 'skipped'
             WHEN is_credit THEN 'credit'
             WHEN start_status = 'Sent' AND payment = 'N' THEN 'skipped'
             WHEN bad_vin THEN 'bad_vin'
             WHEN reads_lines AND t.error_desc IS NOT NULL THEN 'line_error'
             ELSE 'passed' END AS outcome,
        CASE WHEN outcome IN ('credit', 'bad_vin') THEN c.error_desc WHEN outcome = 'line_error' THEN t.error_desc END AS fault
    FROM selected
    JOIN {{invoice_header_checks}} c USING (invoice_id)
    LEFT JOIN {{invoice_error_text}} t USING (invoice_id)
)
SELECT *, was_stored AND start_status IS NULL AS is_reset,
    CASE WHEN outcome = 'credit' THEN 'Manual'
         WHEN outcome = 'line_error' THEN if(payment = 'Y' AND start_status IS DISTINCT FROM 'N', 'Manual', 'Error')
         WHEN outcome <> 'passed' THEN NULL
         WHEN coalesce(start_status, 'N') = 'N' AND payment IN ('Y', 'P') THEN 'Paid'
         WHEN start_status = 'Sent' AND payment = 'Y' THEN 'Paid'
         WHEN start_status IS NULL AND payment = 'N' THEN 'Sent'
         WHEN start_status = 'Error' AND (payment = 'Y' OR uses_greatest) THEN 'Sent' END AS given_status,
    coalesce(given_status, if(is_reset, 'N', start_status)) AS next_status,
    CASE WHEN outcome = 'passed' AND start_status = 'Sent' THEN 'P'
         WHEN outcome = 'passed' AND (start_status IS NULL OR (start_status = 'Error' AND payment = 'Y')) THEN 'A'
         ELSE stored_code END AS next_code
FROM judged
