WITH numbered AS (
    SELECT *, ceil(row_number() OVER (PARTITION BY run_id ORDER BY invoice_number, vin, region) / 200)::BIGINT AS batch_no
    FROM invoice_backlog WHERE run_id IS NOT NULL
), lists AS (
    SELECT run_id, batch_no, count(*) AS entries,
        string_agg(DISTINCT invoice_number, ',' ORDER BY invoice_number) AS invoice_list,
        string_agg(DISTINCT vin, ',' ORDER BY vin) AS vin_list,
        string_agg(DISTINCT region, ',' ORDER BY region) AS region_list
    FROM numbered GROUP BY ALL
)
SELECT *, coalesce(length(invoice_list) > 4000 OR length(vin_list) > 4000 OR length(region_list) > 4000, false) AS too_long
FROM lists
