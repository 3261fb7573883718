WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY invoice_id ORDER BY staged_at, payment NULLS FIRST, check_date NULLS FIRST) AS turn
    FROM (SELECT DISTINCT invoice_id, staged_at, payment, check_date FROM payment_updates WHERE staged_at IS NOT NULL)
), transitions(old_status, payment, new_status) AS (
    VALUES (NULL, 'Y', 'Paid'), (NULL, 'P', 'Paid'), ('N', 'Y', 'Paid'), ('N', 'P', 'Paid'),
        (NULL, 'N', 'Sent'), ('Sent', 'Y', 'Paid'), ('Error', 'Y', 'Sent')
), walk(invoice_id, sent_status, updates, moves, paid_at, payment_date) AS (
    SELECT invoice_id, sent_status, 0::BIGINT, 0::BIGINT, NULL::TIMESTAMP, NULL::VARCHAR
    FROM numbered LEFT JOIN extract_state USING (invoice_id) WHERE turn = 1
    UNION ALL
    SELECT w.invoice_id, coalesce(new_status, w.sent_status), turn, w.moves + (new_status IS NOT NULL)::BIGINT,
        if(new_status = 'Paid', staged_at, w.paid_at), if(new_status = 'Paid', check_date, w.payment_date)
    FROM walk w
    JOIN numbered u ON u.invoice_id = w.invoice_id AND turn = w.updates + 1
    LEFT JOIN transitions t ON old_status IS NOT DISTINCT FROM w.sent_status AND t.payment = u.payment
)
SELECT * FROM walk QUALIFY updates = max(updates) OVER (PARTITION BY invoice_id)
