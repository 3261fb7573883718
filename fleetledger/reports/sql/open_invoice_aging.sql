WITH undated AS (FROM extract_state WHERE sent_status IS NULL OR sent_status NOT IN ('Paid', 'Manual')),
aged AS (
    SELECT region, vendor_id, coalesce(dealer_invoice_amt, 0) AS amount, (DATE '2024-07-01' - invoice_day)::INTEGER AS age
    FROM {{dated_invoices}}
)
SELECT region, vendor_id, count(*) AS invoices, sum(amount) AS open_amount, sum(if(age <= 30, amount, 0)) AS upto_30,
    sum(if(age > 30 AND age <= 60, amount, 0)) AS upto_60, sum(if(age > 60 AND age <= 90, amount, 0)) AS upto_90,
    sum(if(age > 90, amount, 0)) AS over_90, sum(if(age IS NULL, amount, 0)) AS undated, max(age) AS oldest_days,
    rank() OVER (PARTITION BY region ORDER BY sum(amount) DESC) AS region_rank
FROM aged
GROUP BY region, vendor_id
