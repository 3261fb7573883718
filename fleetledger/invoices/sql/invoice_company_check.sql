SELECT invoice_id, first_org AS org_id, first_code AS company_code, count(*) AS row_count,
    count(*) FILTER (mismatch) AS mismatches, min(seq) FILTER (mismatch) AS first_mismatch
FROM {{current_rows}}
GROUP BY invoice_id, first_org, first_code
