SELECT country, if(lookup_rows = 0, 'missing', 'ambiguous') AS problem,
    count(*) AS records, count(DISTINCT run_id) AS runs, min(record_id) AS first_record_id
FROM {{vehicle_org_lookup}} JOIN vehicle_feed USING (record_id)
WHERE lookup_rows <> 1
GROUP BY ALL
