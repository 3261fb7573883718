WITH latest AS (
    SELECT vin, country, model FROM vehicle_master
    QUALIFY row_number() OVER (PARTITION BY vin ORDER BY creation_date DESC NULLS LAST, country, model) = 1
), costs AS (
    SELECT vin, count(*) AS headers, sum(bo + ad + dt + mc2 + fp + fi + hb) AS cost
    FROM invoice_headers JOIN {{invoice_bucket_totals}} USING (invoice_id) GROUP BY vin
)
SELECT country, model, count(*) AS vehicles, sum(headers)::BIGINT AS invoices, sum(cost) AS total_cost,
    list(cost ORDER BY cost)[(count(*) + 1) // 2] AS median_cost
FROM latest JOIN costs USING (vin)
GROUP BY country, model
