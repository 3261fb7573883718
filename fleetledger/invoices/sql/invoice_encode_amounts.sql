WITH thousandths AS (
    SELECT invoice_id, list_transform(
        [dealer_invoice_amt, service_vehicle_tax_amt, fact_invoice_rebate_amt,
         bo, dt, ad, hb, fi, fp, mc2, mt, lt, md, ic, bo + ad + dt + mc2 + fp + fi + hb, 0],
        lambda amount: (coalesce(amount, 0) * 1000)::HUGEINT) AS amounts
    FROM invoice_headers JOIN {{invoice_bucket_totals}} USING (invoice_id)
), encoded AS (
    SELECT invoice_id, list_transform(amounts, lambda n, place: CASE
        WHEN n = 0 THEN '0000000000{'
        WHEN n % 10 = 0 THEN (abs(n) // 100) || if(n > 0, '{ABCDEFGHI', '}JKLMNOPQR')[(abs(n) // 10 % 10 + 1)::BIGINT]
        WHEN place > 3 THEN '0' END) AS texts
    FROM thousandths
)
SELECT invoice_id, texts[1] AS frm_dealer_invoice_amt, texts[2] AS frm_service_vehicle_tax_amt,
    texts[3] AS frm_fact_invoice_rebate_amt, texts[4] AS frm_bo, texts[5] AS frm_dt, texts[6] AS frm_ad,
    texts[7] AS frm_hb, texts[8] AS frm_fi, texts[9] AS frm_fp, texts[10] AS frm_mc2, texts[11] AS frm_mt,
    texts[12] AS frm_lt, texts[13] AS frm_md, texts[14] AS frm_ic, texts[15] AS sum_of_amounts, texts[16] AS format_zero
FROM encoded
