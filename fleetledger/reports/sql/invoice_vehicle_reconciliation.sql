WITH mentions(raw_vin, source, amount) AS (
    SELECT vin, 'invoice', dealer_invoice_amt FROM invoice_headers
    UNION ALL SELECT vin, 'invoice', dealer_invoice_amt FROM extract_state ANTI JOIN invoice_headers USING (invoice_id)
    UNION ALL SELECT vin, 'master', NULL FROM vehicle_master
    UNION ALL SELECT vin, 'feed', NULL FROM {{feed_records}}
)
SELECT translate(trim(raw_vin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS vin,
    count(*) FILTER (source = 'invoice') AS invoices, count(*) FILTER (source = 'master') AS master_rows,
    count(*) FILTER (source = 'feed') AS feed_records, coalesce(sum(amount), 0) AS net_amount,
    CASE WHEN invoices = 0 THEN 'not_invoiced' WHEN master_rows > 0 THEN 'matched'
         WHEN feed_records > 0 THEN 'waiting' ELSE 'no_vehicle' END AS finding
FROM mentions
WHERE trim(raw_vin, ' ') <> ''
GROUP BY 1
