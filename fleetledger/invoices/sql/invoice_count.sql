SELECT region, run_id, count(*) AS invoices, count(*) FILTER (NOT reopened) AS open_invoices,
    ceil(count(*) / 100)::BIGINT AS pages
FROM {{invoice_eligible}}
GROUP BY GROUPING SETS ((region, run_id), (region))
