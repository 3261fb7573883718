WITH numbered AS (
    SELECT invoice_id, region, row_number() OVER (PARTITION BY region ORDER BY invoice_id) AS row_no
    FROM invoice_headers WHERE region IS NOT NULL AND run_id IS NOT NULL
)
SELECT *, ceil(row_no / 100)::BIGINT AS page_no, (row_no - 1) // 100 * 100 AS page_offset FROM numbered
