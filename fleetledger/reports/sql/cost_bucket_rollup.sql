WITH undated AS (FROM extract_state WHERE sent_status IN ('Sent', 'Paid')),
entries AS (
    SELECT upper(column_name) AS bucket, region, org_id, strftime(invoice_day, '%Y-%m') AS invoice_month, amount
    FROM {{dated_invoices}} UNPIVOT (amount FOR column_name IN (bo, dt, ad, hb, fi, fp, mc2, mt, lt, md, ic))
    WHERE amount <> 0
)
SELECT bucket, (3 - grouping(region) - grouping(org_id) - grouping(invoice_month))::INTEGER AS depth,
    region, org_id, invoice_month, count(*) AS invoices, sum(amount) AS amount
FROM entries
GROUP BY bucket, ROLLUP (region, org_id, invoice_month)
