WITH requests AS (
    SELECT invoice_number, vin, region, count(*) AS attempts, max(creation_date) AS last_attempt
    FROM invoice_backlog GROUP BY ALL
), resolved AS (
    SELECT r.*, count(h.invoice_id) AS matches, if(count(h.invoice_id) = 1, min(h.invoice_id), NULL) AS found_id
    FROM requests r
    LEFT JOIN invoice_headers h
        ON h.invoice_number = r.invoice_number AND h.region = r.region AND h.vin IS NOT DISTINCT FROM r.vin
    GROUP BY ALL
)
SELECT r.* EXCLUDE (found_id), CASE matches WHEN 0 THEN 'not_staged' WHEN 1 THEN 'found' ELSE 'ambiguous' END AS resolution,
    found_id AS invoice_id, sent_status
FROM resolved r LEFT JOIN extract_state s ON s.invoice_id = found_id
