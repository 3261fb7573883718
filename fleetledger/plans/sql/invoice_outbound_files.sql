WITH outgoing AS (
    SELECT region, sent_status, [dealer_invoice_amt, bo, dt, ad, hb, fi, fp, mc2, mt, lt, md, ic] AS amounts,
        len(list_filter(amounts, lambda amount: amount % 0.01 <> 0)) > 0 AS is_held
    FROM extract_state WHERE sent_status IN ('Sent', 'Paid')
)
SELECT region, sent_status, count(*) FILTER (is_held) AS held, count(*) FILTER (NOT is_held) AS records,
    coalesce(sum(amounts[1]) FILTER (NOT is_held), 0) AS dealer_total,
    coalesce(sum(list_sum(amounts[2:])) FILTER (NOT is_held), 0) AS bucket_total,
    coalesce(sum(len(list_filter(amounts, lambda amount: amount < 0))) FILTER (NOT is_held), 0)::BIGINT AS negative_fields
FROM outgoing
GROUP BY region, sent_status
