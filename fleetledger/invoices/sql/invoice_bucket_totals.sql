WITH costs AS (
    SELECT invoice_id, tag, mapped, coalesce(amount, 0)::DECIMAL(28, 3) + if(starts_line, coalesce(discount, 0), 0) AS cost
    FROM {{current_rows}} WHERE active
)
SELECT invoice_id,
    sum(if(tag = 'BO', cost, 0)) AS bo, sum(if(tag = 'DT', cost, 0)) AS dt, sum(if(tag = 'AD', cost, 0)) AS ad,
    sum(if(tag = 'HB', cost, 0)) AS hb, sum(if(tag = 'FI', cost, 0)) AS fi, sum(if(tag = 'FP', cost, 0)) AS fp,
    sum(if(tag = 'MC2', cost, 0)) AS mc2, sum(if(tag = 'MT', cost, 0)) AS mt, sum(if(tag = 'LT', cost, 0)) AS lt,
    sum(if(tag = 'MD', cost, 0)) AS md, sum(if(tag = 'IC', cost, 0)) AS ic,
    count(*) FILTER (NOT mapped) AS unmapped_rows
FROM invoice_headers LEFT JOIN costs USING (invoice_id)
GROUP BY invoice_id
