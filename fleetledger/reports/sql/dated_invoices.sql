-- The table `undated`, which the enclosing statement defines, with the day that its invoice_date starts with.
SELECT *,
    CASE WHEN regexp_full_match(invoice_date[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND invoice_date >= '0001'
         THEN try_cast(invoice_date[1:10] AS DATE) END AS invoice_day
FROM undated
