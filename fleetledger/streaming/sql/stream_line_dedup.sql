WITH kept AS (
    SELECT DISTINCT * EXCLUDE (creation_date, created_by, last_update_date, last_updated_by, last_update_login)
    FROM invoice_lines
)
SELECT run_id, count(*) AS kept_rows, count(DISTINCT invoice_id) AS invoices, coalesce(sum(amount), 0) AS amount
FROM kept
GROUP BY run_id
