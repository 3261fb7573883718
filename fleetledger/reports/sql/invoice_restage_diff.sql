WITH staged AS (
    SELECT * EXCLUDE (creation_date, created_by, last_update_date, last_updated_by, last_update_login) FROM invoice_lines
), new_rows AS (
    SELECT * EXCLUDE (run_id) FROM staged SEMI JOIN invoice_headers USING (invoice_id, run_id)
), earlier_runs AS (
    SELECT l.invoice_id, l.run_id
    FROM invoice_lines l JOIN invoice_headers h ON h.invoice_id = l.invoice_id AND h.run_id <> l.run_id
    WHERE l.invoice_id IN (SELECT invoice_id FROM new_rows)
    QUALIFY row_number() OVER (PARTITION BY l.invoice_id ORDER BY l.creation_date DESC NULLS LAST, l.run_id DESC) = 1
), old_rows AS (
    SELECT * EXCLUDE (run_id) FROM staged SEMI JOIN earlier_runs USING (invoice_id, run_id)
), compared AS (
    SELECT *, 0 AS direction FROM (FROM new_rows INTERSECT FROM old_rows)
    UNION ALL SELECT *, 1 FROM (FROM new_rows EXCEPT FROM old_rows)
    UNION ALL SELECT *, -1 FROM (FROM old_rows EXCEPT FROM new_rows)
)
SELECT invoice_id, run_id AS previous_run, count(*) FILTER (direction = 0) AS kept_rows,
    count(*) FILTER (direction = 1) AS added_rows, count(*) FILTER (direction = -1) AS removed_rows,
    coalesce(sum(direction * amount::DECIMAL(28, 3)), 0) AS amount_change
FROM earlier_runs JOIN compared USING (invoice_id)
GROUP BY ALL
